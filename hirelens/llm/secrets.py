"""Secrets in texts, told from copied examples by who owns them.

Texts are searched for assignments of passwords and tokens, access keys, long
hexadecimal strings and provider tokens. Each candidate's hash is then counted
over the corpus by distinct repositories and owners: a value that many owners
hold is an example from some manual; one that a single owner holds looks live.

Every match is a row of its own, whose place is the running sum of the lengths
before it, so a text full of matches costs no more per match than others.
Everything runs as Spark expressions. Null texts are empty, null repositories
and owners count as one unnamed each, repeated rows are reported each, an empty
table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.shared import read_table, written

MANY_OWNERS = 3

# Kind -> pattern, the group that holds the value, and the least length of that group.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "provider": (r"(?:gh[pousr]_|xox[abprs]-|sk-|AIza|eyJ)[A-Za-z0-9_.-]{16,}", 0, 20),
}
BASE_KINDS = ("assign", "access", "hex")


def _matches(text: Column, kind: str) -> Column:
    """Array of (kind, n, gap, length, good, value) of one kind's matches, in order.

    ``gap`` is the length of the text between a match and the one before it, and
    ``value`` the hash of the secret itself.
    """
    pattern, group, least = KINDS[kind]
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.transform(F.split(text, pattern, -1), F.char_length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    zipped = F.arrays_zip(whole.alias("whole"), values.alias("value"), F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"))

    def match(x: Column, n: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            n.alias("n"),
            x["gap"].alias("gap"),
            F.char_length(x["whole"]).alias("length"),
            (F.char_length(x["value"]) >= least).alias("good"),
            F.sha2(x["value"].cast("binary"), 256).alias("value"),
        )

    return F.when(text.rlike(pattern), F.transform(zipped, match))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _rank(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), kind)


def find_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row per row of ``docs``: its spans, and how many of its values look live or like examples."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind:string,n:int,gap:int,length:int,good:boolean,value:string>>")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.concat(*(F.coalesce(_matches(text, kind), none) for kind in KINDS)).alias("matches"),
    )
    rows = written(rows, "secret_matches")

    so_far = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row_id", "kind").orderBy("n"))
    spans = rows.select("row_id", "repository", "owner", F.inline("matches")).withColumn("end", so_far).where("good")
    spans = written(spans.select("row_id", "repository", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "value"), "secret_spans")
    found = F.array_sort(F.collect_list(F.struct("start", _rank(F.col("kind")).alias("rank"), "end", "kind")))
    listed = spans.groupBy("row_id").agg(*(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS), found.alias("found"))

    seen = written(spans.select("row_id", "repository", "owner", "value").distinct(), "secret_values")
    repositories = seen.select("value", "repository", "owner").distinct().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    spread = repositories.groupBy("value").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))
    judged = seen.select("row_id", "value").join(written(spread, "secret_owners"), "value")
    example = F.col("n_owners") >= MANY_OWNERS
    per_row = judged.groupBy("row_id").agg(
        F.count_if(~example).alias("n_live"), F.count_if(example).alias("n_examples"), F.max("n_repositories").alias("most_repositories")
    )

    base = F.coalesce(_listed(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), F.lit(""))
    counts = [*(f"n_{kind}" for kind in KINDS), "n_live", "n_examples", "most_repositories"]
    count = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts}
    return rows.select("row_id", "doc_id").join(listed.join(per_row, "row_id"), "row_id", "left").select(
        "doc_id",
        *(count[f"n_{kind}"] for kind in KINDS),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        F.coalesce(_listed(F.col("found")), F.lit("")).alias("spans"),
        *(count[c] for c in counts[-3:]),
    )


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document; a source is an owner, and its documents in one language a repository."""
    docs = read_table(spark, root, "documents")
    return find_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
