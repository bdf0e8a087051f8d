"""Secret scans over a content-addressed ledger.

Every version of every document is a blob, named by the digest of its text.  The
ledger records which rule versions have seen which blob and what they found.  A scan
reads only blobs that the ledger lacks for some rule version, each one once however
many documents hold it, and joins the findings back to all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.joins import sieve_by
from tickertone.session import cut_lineage
from tickertone.sources.tables import read_table

# Spans sort by start, then by the order in which the kinds are listed.
SPAN = "struct<start: int, place: int, kind: string, end: int>"
_SPAN_ARROW = pa.struct([("start", pa.int32()), ("place", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
FOUND = f"array<struct<rule_version: string, spans: array<{SPAN}>>>"
_FOUND_ARROW = pa.list_(pa.struct([("rule_version", pa.string()), ("spans", pa.list_(_SPAN_ARROW))]))

# Rule versions, each with its kinds: pattern, group whose length counts, least length.  A
# group named "span" is what a match finds, if it isn't the whole match.
# A match that is too short is dropped, and the search goes on behind it.
RULES: dict[str, dict[str, tuple[str, int | str, int]]] = {
    "basic-1": {
        "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    },
    "keys-1": {
        "pem": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 60),
        # The first run is entered at its start alone, so one of many "eyJ" is read once.
        "jwt": (r"(?<![A-Za-z0-9_-])(?:(?!eyJ)[A-Za-z0-9_-])*+(?P<span>eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)",
                "span", 40),
    },
}
KIND_ORDER = [kind for kinds in RULES.values() for kind in kinds]
BASIC_KINDS = list(RULES["basic-1"])


def _searcher(pattern: str, group: int | str, least: int):
    """A function that yields the (start, end) of each match of at least ``least``."""
    if pattern.startswith("[") and pattern.endswith("]+"):
        # A run of one class: shorter runs can't hold a longer match, so skip them at once.
        search = re.compile(f"{pattern[:-1]}{{{least},}}")
        return lambda text: (match.span() for match in search.finditer(text))
    search = re.compile(pattern)
    found = search.groupindex.get("span", 0)
    return lambda text: (match.span(found) for match in search.finditer(text)
                         if match.end(group) - match.start(group) >= least)


def _scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """What the asked rule versions find in each text; only one text at a time is a Python string."""
    rules = {version: [(KIND_ORDER.index(kind), kind, _searcher(*rule)) for kind, rule in kinds.items()]
             for version, kinds in RULES.items()}
    for texts, asked in columns:
        yield pa.array([[{"rule_version": version,
                          "spans": [{"start": start, "place": place, "kind": kind, "end": end}
                                    for place, kind, search in rules[version] for start, end in search(text)]}
                         for version in versions]
                        for text, versions in zip((text.as_py() for text in texts), asked.to_pylist())], _FOUND_ARROW)


def _blob(text_col: str):
    """The content address of a text; a null text is the empty blob."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def scan_new_blobs(docs: DataFrame, ledger: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                   versions: tuple[str, ...] = tuple(RULES)) -> DataFrame:
    """Ledger rows (blob, rule_version, spans) for every pair that ``ledger`` lacks.

    Append them to the ledger, and another scan of the same texts reads none of them.
    One document stands for all that hold a blob, so copies are scanned once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), _blob(text_col).alias("text_blob"))
    counted = texts.groupBy(F.col("text_blob").alias("blob")).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    if ledger is None:
        known = counted.where("copies > 1")
    else:
        listed = ledger.where(F.col("rule_version").isin(*versions)).select("blob", "rule_version")
        known = counted.where("copies > 1").select("blob").unionByName(listed.select("blob"))
    sifted = sieve_by(texts, "text_blob", known.select("blob"))
    scanned = lambda rows: rows.select("blob", F.explode(F.arrow_udf(_scan, FOUND)("text", "asked")).alias("found"))
    # Texts that are new and have no copy are scanned where they lie.
    single = scanned(sifted.where("not _sifted").select(F.col("text_blob").alias("blob"), "text", F.array(*map(F.lit, versions)).alias("asked")))

    held = (sieve_by(counted, "blob", known.select("blob")).where("_sifted")
            .select("blob", "id", F.explode(F.array(*map(F.lit, versions))).alias("rule_version")))
    if ledger is not None:
        held = held.join(listed, ["blob", "rule_version"], "left_anti")
    unseen = held.groupBy(F.col("id").alias("unseen_id"), "blob").agg(F.collect_set("rule_version").alias("asked"))
    copied = scanned(sifted.where("_sifted").join(unseen.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("unseen_id")))
                     .where(F.col("text_blob") == F.col("blob")))
    return (single.select("blob", "found.rule_version", "found.spans").unionByName(
        copied.groupBy("blob", "found.rule_version").agg(F.any_value("found.spans").alias("spans"))))


def findings(docs: DataFrame, ledger: DataFrame, text_col: str = "text", spans_col: str = "secrets",
             versions: tuple[str, ...] = tuple(RULES)) -> DataFrame:
    """``docs`` with the spans that the ledger holds for each text, sorted by start.

    A span has ``start``, ``end`` (exclusive), both in characters, and ``kind``.
    """
    spans = (ledger.where(F.col("rule_version").isin(*versions) & (F.size("spans") > 0))
             .groupBy(F.col("blob").alias("_blob"))
             .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("_spans")))
    # Most texts hold nothing; only those that may hold a secret are shuffled.
    sifted = sieve_by(docs.withColumn("_text_blob", _blob(text_col)), "_text_blob", spans.select("_blob"))
    doubtful = sifted.where("_sifted").join(spans, F.col("_text_blob") == F.col("_blob"), "left")
    return (sifted.where("not _sifted").unionByName(doubtful, allowMissingColumns=True)
            .withColumn(spans_col, F.coalesce("_spans", F.array().cast(f"array<{SPAN}>")))
            .drop("_text_blob", "_sifted", "_blob", "_spans"))


def _mask(text: str, cuts: list[dict]) -> str:
    kept, at = [], 0
    for cut in cuts:
        if cut["end"] > at:
            kept += [text[at:cut["start"]], f"<{cut['kind']}>"] if cut["start"] >= at else []
            at = cut["end"]
    return "".join([*kept, text[at:]])


def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text with its spans replaced by the name of their kind in angle brackets.

    Texts without spans stay in their Arrow buffer.
    """
    held = pc.and_(texts.is_valid(), pc.fill_null(pc.greater(pc.list_value_length(spans), 0), False))
    masked = [_mask(text.as_py(), cuts) for text, cuts in zip(texts.filter(held), spans.filter(held).to_pylist())]
    return pc.replace_with_mask(texts, held, pa.array(masked, texts.type))


def redact(docs: DataFrame, ledger: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` in the same columns and rows, with every secret masked in the text."""
    new = cut_lineage(scan_new_blobs(docs, ledger, id_col, text_col))
    known = new if ledger is None else ledger.select(*new.columns).unionByName(new)
    name = "secrets"
    while name in docs.columns:
        name += "_"
    found = findings(docs, known, text_col, name)
    return found.withColumn(text_col, F.arrow_udf(mask_spans, "string")(text_col, name)).select(*docs.columns)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of the ``documents`` table, by kind and place."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ledger = scan_new_blobs(docs)
    blobs = docs.select("doc_id", _blob("text").alias("text_blob"))
    spans = ledger.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    found = blobs.join(spans, F.col("text_blob") == F.col("blob"), "left")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    basic = F.filter("spans", lambda x: x["kind"].isin(*BASIC_KINDS))
    return found.select("doc_id", *map(count, BASIC_KINDS), F.sha2(text(basic), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))
