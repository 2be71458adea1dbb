"""Secret scanning over every version of every text, each distinct text once.

A version is addressed by the SHA-256 of its content.  A ledger table records
which contents were scanned under which rules and what was found, so a run
scans only the pairs of content and rules it has not seen and reads everything
else back.  Built from DataFrame functions only.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import free_name, read_table
from panelwatch.session import run_dir
from panelwatch.sources.paths import exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose capture group ``value`` (0: the whole
    match), the part to hide, has ``least`` characters or more and ends the match."""
    kind: str
    pattern: str
    value: int = 0
    least: int = 1


#: Credentials every scan reports: assignments, cloud access ids, long hex keys.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: A private key from its first line to its END line.  Where that is missing, or a full stop
#: tells that prose stands between, to the last line of base64 (or long run of it on one line).
#: Line breaks may be written as \n.  Possessive repeats keep long keys off the matcher's stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:[^-.]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])++(?:Proc-Type|DEK-Info): ?[A-Za-z0-9,-]++)*+"
    r"(?:(?:\s|\\[nr])++[A-Za-z0-9+/]{40,}+=*+"
    r"|(?:\r?\n|(?:\\r)?\\n)[ \t]*+[A-Za-z0-9+/]++=*+(?=[ \t]*+(?:[\r\n\\\"']|\z)))*+)")
#: Further kinds, reported beside the base ones.
EXTRA_RULES = (Rule("pem", PRIVATE_KEY),)
RULES = BASE_RULES + EXTRA_RULES
HIDDEN = "[SECRET]"
LEDGER_SCHEMA = "blob string, found array<struct<start: int, rule: int, stop: int, secret: int, kind: string>>, rules string"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name that changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Every match of a rule, in order, with the length of the text before it
    since the last match, its own length and that of its value."""
    lengths = lambda parts: F.transform(parts, F.length)
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("own"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.value))).alias("value"))
    found = F.transform(found, lambda m, i: F.struct(
        F.lit(number).alias("rule"), i.alias("i"), m["gap"].alias("gap"), m["own"].alias("own"), m["value"].alias("value")))
    return F.when(text.rlike(rule.pattern), found)


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, found) of every row of ``blobs`` (blob, text): all matches of all
    rules by start and then rule, in code points, end exclusive."""
    matches = F.filter(F.array(*[_matches(F.col("text"), n, r) for n, r in enumerate(rules)]), F.isnotnull)
    rows = blobs.select("blob", F.inline_outer(F.flatten(matches)))
    upto = "sum(coalesce(gap, 0) + coalesce(own, 0)) OVER (PARTITION BY blob, rule ORDER BY i)"
    least = F.element_at(F.array(*[F.lit(r.least) for r in rules]), F.col("rule") + 1)
    kind = F.element_at(F.array(*[F.lit(r.kind) for r in rules]), F.col("rule") + 1)
    spans = rows.withColumn("stop", F.expr(upto).cast("int")).select("blob", F.when(
        F.col("own").isNotNull() & (F.col("value") >= least), F.struct(
            (F.col("stop") - F.col("own")).alias("start"), "rule", "stop",
            (F.col("stop") - F.col("value")).alias("secret"), kind.alias("kind"))).alias("span"))
    return spans.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("found"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` (any columns, one of them ``text``) with a column ``found``
    in place of ``text``: the spans of all rules in that row's text.

    ``ledger`` is a folder that one run at a time may write; it is created when
    missing.  A NULL text counts as empty, repeated texts are scanned once, and
    a changed rule has everything scanned anew under its own name.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    blob = free_name(versions, "blob")
    text = F.coalesce("text", F.lit(""))
    keyed = versions.withColumn(blob, F.sha2(text, 256))
    unseen = keyed.select(F.col(blob).alias("blob"), text.alias("text"))
    if exists(spark, ledger):
        known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == version)
        unseen = unseen.join(known.select("blob"), "blob", "left_anti")
    scan(unseen.dropDuplicates(["blob"]), rules).withColumn("rules", F.lit(version)) \
        .write.mode("append").partitionBy("rules").parquet(ledger)
    found = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == version) \
        .select(F.col("blob").alias(blob), "found")
    return keyed.drop("text", "found").join(found, blob).drop(blob)


def redact(text: Column, found: Column) -> Column:
    """``text`` with the value of every found span replaced by a mark;
    overlapping spans share one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    def hide(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["secret"] - done["at"])
        return F.when(span["secret"] >= done["at"], F.struct(
            F.concat(done["out"], before, F.lit(HIDDEN)).alias("out"), span["stop"].alias("at"))) \
            .otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], span["stop"]).alias("at")))
    by_secret = F.array_sort(found, lambda a, b: a["secret"] - b["secret"])
    return F.aggregate(by_secret, start, hide, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))


def hide_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark, and ``n_chars``
    (where present) brought up to date.  Other rows and columns stay as they are."""
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    key, spans = free_name(docs, "blob"), free_name(docs, "spans")
    hits = scan_versions(docs.select("text", blob.alias(key)), ledger, rules) \
        .where(F.size("found") > 0).dropDuplicates([key]).select(key, F.col("found").alias(spans))
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col(spans)))
    out = docs.withColumn(key, blob).join(hits, key, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(spans).isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return out.select(docs.columns)


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = scan_versions(docs, run_dir(spark, "ledger"))
    base = F.filter("found", lambda s: s["rule"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(r.kind) for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
