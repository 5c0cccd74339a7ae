import random

from pyspark.sql import functions as F

from ledgerlens.llm.licenses import NOTICES, WORDINGS, find_licenses


def test_notices_in_texts(spark, documents, words):
    templates = spark.createDataFrame([*NOTICES.items(), (None, "no name"), ("blank", None)], "license string, text string")
    rows, want = [], set()
    for i, (name, text) in enumerate(NOTICES.items()):
        for j in range(12):
            filler = [" ".join(words(j * 5)), " ".join(words(11 - j))]
            rows.append((i * 20 + j, f"{filler[0]}\n{text.upper() if j % 2 else text}.\n{filler[1]}"))
            want.add((i * 20 + j, name))
    long = NOTICES["MIT (permission notice)"]
    rows += [(500, long.replace("charge", "costs")), (501, "Licensed under the"), (502, None), (503, ""),
             (504, "license version apache released permission " * 50), (None, NOTICES["MIT"])]
    got = {(r.doc_id, r.license) for r in find_licenses(documents(rows), templates).collect()}
    assert got == want | {(None, "MIT")}  # of the changed notice less than 80% of the shingles are left
    assert (500, "MIT (permission notice)") in {(r.doc_id, r.license) for r in find_licenses(documents(rows), templates, 0.65).collect()}
    assert find_licenses(documents([]), templates).count() == 0


def test_no_short_notice_is_missed(spark, documents, words):
    templates = spark.createDataFrame([("MIT", NOTICES["MIT"])], "license string, text string")
    rows = [(i, " ".join([*words(i % 23), NOTICES["MIT"]])) for i in range(6000)]
    assert find_licenses(documents(rows), templates).count() == len(rows)


def test_headers_and_license_texts_are_told_apart(spark, documents):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or any later version.")
    bsd = NOTICES["BSD"] + ": ... other materials provided with the distribution. "
    rows = [(gnu.format(""), {"GPL"}), (gnu.format("Lesser "), {"LGPL"}), (gnu.format("Affero "), {"AGPL"}),
            (bsd + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS", {"BSD", "BSD-2-Clause"}),
            (bsd + "Neither the name of the holder " + dict(WORDINGS)["BSD-3-Clause"], {"BSD", "BSD-3-Clause"}),
            *[(text, {name}) for name, text in WORDINGS]]
    templates = spark.createDataFrame([*NOTICES.items(), *WORDINGS], "license string, text string")
    got = [(r.doc_id, r.license) for r in find_licenses(documents([(i, t) for i, (t, _) in enumerate(rows)]), templates).collect()]
    assert sorted(got) == sorted((i, name) for i, (_, names) in enumerate(rows) for name in names)


def test_edited_notices_against_brute_force(spark, documents, words):
    """Made-up templates of 3 to 60 words in texts, with words changed, added and left out."""
    def shingles(text):
        w = text.lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    rng = random.Random(3)
    known = [(f"license {i % 20}", " ".join(words(3 + 57 * i // 39))) for i in range(40)]
    rows = []
    for i in range(1500):
        notice = rng.choice(known)[1].split()
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(notice))
            notice[at:at + rng.randrange(2)] = words(rng.randrange(2))
            notice = notice or words(1)
        rows.append((i, " ".join([*words(rng.randrange(40)), *notice, *words(rng.randrange(40))])))
    rows += [rows[0], (1500, " ".join(words(200_000)) + " " + known[39][1])]
    want = []
    for i, text in rows:
        of_text = shingles(text)
        best = {}
        for name, template in known:
            best[name] = max(best.get(name, 0), len(of_text & shingles(template)) / len(shingles(template)))
        want += [(i, name, share) for name, share in best.items() if share >= 0.8]
    clashing = documents(rows).withColumn("license", F.lit("x")).withColumn("known", F.lit(1)).withColumn("contained", F.lit(2))
    got = find_licenses(clashing, spark.createDataFrame(known, "license string, text string")).collect()
    assert len(want) > 800 and sorted(tuple(r) for r in got) == sorted(want)
