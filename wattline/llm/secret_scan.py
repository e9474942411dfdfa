"""Secret scans over an incremental ledger of text blobs.

The same text reaches a corpus many times: copied files, unchanged files in
every version of a tree, crawls of one page.  Texts are therefore addressed by
content (SHA-256).  A ledger table records which blob was scanned with which
version of the rules; a run scans only the pairs that the ledger lacks, appends
its findings, and joins them back to every row that carries the blob.

Patterns run in Spark's own regular-expression functions.  Those return the
matched strings but not where they lie, so offsets are summed up from the
lengths of the matches and of the text between them.  The sums run over short
blocks of matches first and then over the blocks, because Spark copies an array
each time it grows by an element: a list of a million checksums stays affordable.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import read_table
from wattline.session import work_folder

RULE_VERSION = "3"


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one capture group."""

    kind: str
    pattern: str
    group: int
    least: int
    cue: str


# Order matters: spans that start together are listed in this order.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        r"(?i)password|passwd|secret|token|api_?key",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20, "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24, r"[0-9a-f]{24}"),
)
# What may stand between the lines of a key: blanks, and the marks of quotes, comments and diffs.
BETWEEN = r"""(?:[\s"'`,;:>|#*+]|\\++[nrt]?|//|-(?!----))*+"""
# A key runs to its END line.  Where that is missing it has headers, long base64 lines
# and a shorter last one, which is padded or has its line to itself.
KEY_BODY = (
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{BETWEEN}[A-Z][A-Za-z]*+-[A-Z][A-Za-z]*+: [^\r\n\\]*+)*+"
    rf"(?:{BETWEEN}[A-Za-z0-9+/]{{16,}}+=*+)*+"
    rf"(?:(?<=[A-Za-z0-9+/]{{16}}){BETWEEN}[A-Za-z0-9+/]++(?:=++|(?=[\x20\t]*+(?:[\r\n\"'\\]|\z))))?+)"
)
EXTRA_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + KEY_BODY, 0, 1, "-----BEGIN "),
)
RULES = BASE_RULES + EXTRA_RULES
SPANS = "array<struct<start:int,ord:int,end:int,kind:string>>"
BLOCK = 128


def no_spans() -> Column:
    return F.array().cast(SPANS)


def spans_of(text: Column, rule: Rule) -> Column:
    """All spans of one rule as an array of (start, ord, end, kind)."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    graded = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    lengths = F.zip_with(
        F.transform(F.split(text, rule.pattern, -1), F.length),
        F.zip_with(whole, graded, lambda w, g: F.struct(F.length(w).alias("w"), F.length(g).alias("g"))),
        lambda gap, m: F.struct(gap.alias("gap"), m["w"].alias("w"), m["g"].alias("g")),
    )
    ordinal = F.lit(RULES.index(rule))
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + F.coalesce(piece["w"], F.lit(0))
        span = F.struct(
            begin.alias("start"), ordinal.alias("ord"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        found = F.when(piece["g"] >= rule.least, F.array_append(state["spans"], span))
        return F.struct(end.alias("at"), F.coalesce(found, state["spans"]).alias("spans"))

    def in_blocks(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(pieces, first, BLOCK), start, step))

    def joined(blocks: Column) -> Column:
        offsets = F.aggregate(
            blocks,
            F.array(F.lit(0)),
            lambda sums, block: F.array_append(sums, F.element_at(sums, -1) + block["at"]),
        )
        return F.flatten(F.zip_with(blocks, F.slice(offsets, F.lit(1), F.size(blocks)), moved))

    def moved(block: Column, offset: Column) -> Column:
        return F.transform(
            block["spans"],
            lambda s: F.struct(
                (s["start"] + offset).alias("start"), s["ord"].alias("ord"), (s["end"] + offset).alias("end"), s["kind"].alias("kind")
            ),
        )

    # A one-element array binds a value to a name, so that it is computed once.
    blocks = F.transform(F.array(lengths), in_blocks)
    found = F.flatten(F.transform(blocks, joined))
    return F.when(text.rlike(rule.cue), found).otherwise(no_spans())


def scan(blobs: DataFrame) -> DataFrame:
    """Findings per (blob, text) row: the spans of all rules, ordered by start."""
    found = [spans_of(F.col("text"), rule) for rule in RULES]
    return blobs.select("blob", F.array_sort(F.concat(*found)).alias("spans"))


def blob_of(text: Column) -> Column:
    """Content address of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger table, or nothing when no run has written it yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(ledger) if files.exists(folder) else None


def update_ledger(docs: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Scan the blobs of ``docs`` that the ledger lacks for this rule version.

    Copies are dropped before the shuffle as well as after it, so one text that
    makes up a third of all rows is moved once per task.  Appending is atomic
    per task, and a run that stopped halfway is repaired by the next: findings
    depend only on the blob, so a blob written twice says the same twice.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = docs.select(blob_of(F.col(text_col)).alias("blob"), text.alias("text"))
    known = read_ledger(spark, ledger)
    if known is not None:
        seen = known.where(F.col("rule_version") == RULE_VERSION).select("blob").distinct()
        blobs = blobs.join(seen, "blob", "left_anti")
    unseen = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    found = scan(unseen).withColumn("rule_version", F.lit(RULE_VERSION))
    found.write.mode("append").parquet(ledger)
    return (
        spark.read.parquet(ledger)
        .where((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
        .select("blob", "spans")
        .dropDuplicates(["blob"])
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def find_secrets(
    docs: DataFrame, ledger: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: its id and the spans of secrets in its text.

    ``ledger`` is a folder that later runs extend; without one the run keeps a
    ledger of its own.  Null and empty texts have no spans; repeated rows each
    get the findings of their text.  Offsets count code points.
    """
    ledger = ledger or work_folder(docs.sparkSession, "secret-ledger")
    findings = update_ledger(docs, ledger, text_col)
    rows = docs.select(F.col(id_col), blob_of(F.col(text_col)).alias("blob"))
    return rows.join(findings, "blob", "left").select(
        id_col, F.coalesce("spans", no_spans()).alias("spans")
    )


def mask_secrets(docs: DataFrame, ledger: str | None = None, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with each secret replaced by ``[kind]``.

    Overlapping spans are masked as one, under the kind that starts first.
    """
    ledger = ledger or work_folder(docs.sparkSession, "secret-ledger")
    findings = update_ledger(docs, ledger, text_col)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        blob_of(F.col(text_col)).alias("blob"),
    ).join(findings, "blob", "left")
    text = F.col("doc")[text_col]
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        masked = F.concat(state["out"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], masked).otherwise(state["out"]).alias("out"),
        )

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    masked = F.when(F.col("spans").isNull(), text).otherwise(
        F.aggregate("spans", start, step, rest)
    )
    columns = [
        (masked if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns
    ]
    return rows.select(*columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["ord"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
