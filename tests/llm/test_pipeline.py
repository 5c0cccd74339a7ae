import random

import corpus_pipeline


def test_stages_on_made_up_documents(spark, documents, words, workdir):
    """Made-up documents: good ones, shouted junk, near copies and benchmark leaks."""
    rng = random.Random(8)
    good = [(i, " ".join(words(rng.randrange(60, 120)))) for i in range(200)]
    junk = [(300 + i, " ".join(w.upper() + "!!" for w in words(60))) for i in range(60)]
    copies = [(400 + i, good[i][1] + " end") for i in range(30)]
    items = [(i, " ".join(words(30))) for i in range(10)]
    leaks = [(500 + i, " ".join(words(40)) + " " + items[i][1]) for i in range(10)]
    documents(good + junk + copies + leaks).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i, _ in good[::2] + junk[::2]], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{workdir}/labels.parquet")
    docs, kept = spark.read.parquet(f"{workdir}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/stage{k}")
        docs = spark.read.parquet(f"{workdir}/stage{k}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {i for i, _ in good}
    assert clean <= kept[0] and not {i for i, _ in junk} & kept[0]
    assert kept[1] == kept[0] - {i for i, _ in copies}
    assert kept[2] == clean
    out = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in out} <= clean and len(out) > 150 and {r.shard for r in out} <= set(range(40))
