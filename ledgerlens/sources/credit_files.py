"""Credit-bureau deliveries: one XML document per client file.

A delivery is a row ``(file_name, received_at, content)``.  Deliveries come
either from a table of delivered files (:func:`latest_deliveries` reduces it
to the current version of each name) or from a folder of files
(:func:`read_xml_folder`).  :func:`parse_documents` turns each document into
one row holding its deals as nested arrays.  Deals may stand at any depth and
a file that is not well-formed must be refused whole, neither of which Spark's
XML reader with a fixed schema can do, so documents go through Python's XML
parser, each once and where it lies. Arrow batches are worked on in pieces of
bounded size, so a task's memory follows its largest document and not the
number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PIECE_BYTES = 1 << 20  # of documents held as Python objects at once; a larger document is a piece of its own

#: Attributes of a ``deallife`` (state) element that the parser keeps.
STATE_ATTRIBUTES = ("dldateclc", "dlflstat", "dldayexp", "dlamtexp",
                    "dlflstatref", "dlmonth", "dlyear", "dldff")
#: Attributes of a ``crdeal`` (loan) element that the parser keeps.
DEAL_ATTRIBUTES = ("dlref", "dlamt", "dlcurrref", "dlrolesubref")

_STATE = T.StructType([T.StructField(f"_{a}", T.StringType()) for a in STATE_ATTRIBUTES])
_DEAL = T.StructType(
    [T.StructField(f"_{a}", T.StringType()) for a in DEAL_ATTRIBUTES]
    + [T.StructField("dlref", T.ArrayType(T.StringType())),
       T.StructField("deallife", T.ArrayType(_STATE))])
_DOCUMENT = T.StructType([T.StructField("malformed", T.BooleanType()), T.StructField("deals", T.ArrayType(_DEAL))])


def xml_names(files: DataFrame) -> DataFrame:
    """Rows whose name ends in ``.xml`` (case-sensitive), as a folder scan
    with a ``*.xml`` filter would list them."""
    return files.where(F.col("file_name").endswith(".xml"))


def latest_deliveries(files: DataFrame) -> DataFrame:
    """The current version of every file name: the row with the latest
    ``received_at`` (greatest content on a tie), plus ``deliveries``, the
    number of distinct delivery times of the name.

    One aggregation keyed by file name, whose map-side part keeps a name's newest
    row only. Delivery times are counted apart, over the two narrow columns: with a
    distinct count beside it, the contents would be shuffled twice."""
    latest = files.groupBy("file_name").agg(F.max(F.struct("received_at", "content")).alias("_l"))
    times = files.groupBy("file_name").agg(F.count_distinct("received_at").alias("deliveries"))
    return (latest.join(times, "file_name")
            .select("file_name", F.col("_l.received_at").alias("received_at"), "deliveries", F.col("_l.content").alias("content")))


def current_xml_files(files: DataFrame) -> DataFrame:
    """The delivery folder as it stands: latest version of each ``.xml`` name."""
    return (xml_names(files).groupBy("file_name").agg(F.max(F.struct("received_at", "content")).alias("_l"))
            .select("file_name", "_l.*"))


_DECLARED = r"""^\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._:-]+)["']"""


def declared_charset(raw: Column) -> Column:
    """Charset of an XML file's bytes: UTF-16 after a UTF-16 byte-order mark,
    else the declaration's ``encoding``, however long the declaration is, else
    UTF-8 (the XML default)."""
    bom = F.hex(F.substring(raw, 1, 2))
    head = F.substring_index(F.decode(raw, "ISO-8859-1"), "?>", 1)
    enc = F.upper(F.regexp_extract(F.concat(head, F.lit("?>")), _DECLARED, 1))
    return (F.when(bom.isin("FEFF", "FFFE"), F.lit("UTF-16"))
            .when(enc == "", F.lit("UTF-8")).otherwise(enc))


def pieces(contents: pa.Array) -> Iterator[slice]:
    """Neighbouring documents of ``PIECE_BYTES`` together, or a single larger one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(contents), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = max(int(np.searchsorted(ends, before + PIECE_BYTES, side="right")), at + 1)
        yield slice(at, stop)
        at = stop


def decoded(raw: bytes | None, charset: str) -> str | None:
    """File bytes as text; None when the charset is unknown or the bytes do not
    match it, so that one such file is refused and the others are read."""
    try:
        return None if raw is None else raw.decode(charset).lstrip("\ufeff")
    except (LookupError, UnicodeDecodeError):
        return None


def _decoded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for raw, charset in batches:
        for part in pieces(raw):
            yield pa.array(map(decoded, raw[part].to_pylist(), charset[part].to_pylist()), pa.string())


def decode_files(files: DataFrame) -> DataFrame:
    """Files whose ``content`` is bytes, as text by their declared charset. The
    content of a file that cannot be decoded is NULL, which makes it malformed."""
    return files.withColumn("content", F.arrow_udf(_decoded, "string")(F.col("content"), declared_charset(F.col("content"))))


def raw_xml_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes of a folder's XML files (no subfolders, ``*.xml`` only,
    case-sensitive). The file name, URL-decoded, is the client id; the
    modification time stands for the delivery time."""
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xml")
           .option("recursiveFileLookup", "false").load(folder))
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return raw.select(name.alias("file_name"), F.col("modificationTime").cast("timestamp_ntz").alias("received_at"), "content")


def read_xml_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of client XML files as deliveries."""
    return decode_files(raw_xml_folder(spark, folder))


def deals_of(content: str | None) -> list[dict] | None:
    """The ``crdeal`` elements of a document at any depth, in document order,
    with their direct children; None when it is not well-formed XML."""
    try:
        root = ElementTree.fromstring(content) if content is not None else None
    except (ElementTree.ParseError, ValueError):
        root = None
    if root is None:
        return None
    return [{**{f"_{a}": deal.get(a) for a in DEAL_ATTRIBUTES},
             "dlref": [child.text or "" for child in deal.findall("dlref")],
             "deallife": [{f"_{a}": state.get(a) for a in STATE_ATTRIBUTES} for state in deal.findall("deallife")]}
            for deal in root.iter("crdeal")]


def _parsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = to_arrow_type(_DOCUMENT)
    for contents in batches:
        for part in pieces(contents):
            documents = map(deals_of, contents[part].to_pylist())
            yield pa.array([{"malformed": deals is None, "deals": deals} for deals in documents], kind)


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse every document: adds ``malformed`` (not well-formed XML) and
    ``deals``, the document's ``crdeal`` elements in document order.
    Commented-out deals are not elements and never appear.

    The parsed document is produced by a generator over a one-element array.
    Filters that callers put on columns derived from it (such as the file
    status) cannot be pushed below a generator, so each document is parsed
    exactly once; as a plain projection, the optimizer would inline the
    parse into every pushed-down predicate and parse documents many times."""
    keep = [c for c in files.columns if c != "content"]
    doc = F.arrow_udf(_parsed, _DOCUMENT)(F.col("content"))
    parsed = files.select(*keep, F.explode(F.array(doc)).alias("_doc"))
    return parsed.select(*keep, F.col("_doc.malformed").alias("malformed"), F.col("_doc.deals").alias("deals"))


def trimmed(c: Column) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_iso_date(text: Column) -> Column:
    """``yyyy-mm-dd`` text naming a real calendar day."""
    return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def bad_date(state: Column) -> Column:
    """A state whose ``dldateclc`` has text that is not a valid date."""
    d = state["_dldateclc"]
    return d.isNotNull() & (trimmed(d) != "") & ~is_iso_date(trimmed(d))


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``status``: 'skipped' (not a ``.xml`` name), 'malformed',
    'bad_date' (an impossible state date) or 'ok'; and ``deals``/``states``
    counts for parsed files."""
    all_states = F.flatten(F.transform(F.col("deals"),
                                       lambda d: F.coalesce(d["deallife"], F.array())))
    status = (F.when(~F.col("file_name").endswith(".xml"), F.lit("skipped"))
              .when(F.col("malformed"), F.lit("malformed"))
              .when(F.exists(all_states, bad_date), F.lit("bad_date"))
              .otherwise(F.lit("ok")))
    parsed_ok = F.col("file_name").endswith(".xml") & ~F.col("malformed")
    return parsed.select(
        "*", status.alias("status"),
        F.when(parsed_ok, F.size("deals").cast("long")).alias("n_deals"),
        F.when(parsed_ok, F.size(all_states).cast("long")).alias("n_states"))
