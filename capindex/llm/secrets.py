"""Secrets in texts: known patterns, and strings that look random.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal runs. Other long strings are judged by two character Markov models,
one of random strings and one of ordinary identifiers: a string is reported when
its log-likelihood ratio per character speaks for the random model.

The models learn from labelled samples: values that the patterns found are random
strings, all other long words, names and numbers of the same corpus are ordinary ones.
Their tables have a fixed size. Everything runs in Spark's own expressions.

Results: positions count code points, ends are exclusive. A null text counts as
empty and has no spans. Repeated rows are each scanned. Strings that a pattern
already covers are not reported again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = (
    r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
    r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Kind, pattern, and the fewest characters of the match (or of its group).
# Greedy runs of at least n characters are the runs that have n or more.
PATTERNS = [("assign", ASSIGN), ("access", r"AKIA[A-Z0-9]{16,}"), ("hex", r"[0-9a-f]{24,}")]
ASSIGNED_LENGTH = 6
KINDS = [*(kind for kind, _ in PATTERNS), "random"]

# Strings that the models judge: long runs of characters that keys are made of.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
ORDINARY = r"(?<![\p{L}\p{N}])[A-Za-z0-9][A-Za-z0-9_-]{7,}"
ALPHABET = 128  # ASCII


def spans(text: Column, kind: int, pattern: str) -> Column:
    """Every match of a pattern, leftmost first and without overlaps, as
    (start, kind, end, value)."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text between the matches gives their places.
    between = F.split(text, pattern, -1)
    placed = F.aggregate(
        F.arrays_zip(matches.alias("value"), F.slice(between, 1, F.size(matches)).alias("gap")),
        F.struct(
            F.lit(0).alias("at"),
            F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("found"),
        ),
        lambda so_far, x: F.struct(
            (so_far["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
            F.array_append(
                so_far["found"],
                F.struct(
                    (so_far["at"] + F.length(x["gap"])).alias("start"),
                    F.lit(kind).alias("kind"),
                    (so_far["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
                    x["value"].alias("value"),
                ),
            ).alias("found"),
        ),
        lambda done: done["found"],
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), placed).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans of the three patterns, by start and then kind."""
    found = [spans(text, kind, pattern) for kind, (_, pattern) in enumerate(PATTERNS)]
    assigned = F.filter(found[0], lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= ASSIGNED_LENGTH)
    return F.array_sort(F.concat(assigned, *found[1:]))


def pair_counts(values: DataFrame) -> DataFrame:
    """How often each character follows another in the column ``value``, each value
    counting ``weight`` times."""
    pairs = F.transform(
        F.sequence(F.lit(1), F.length("value") - 1),
        lambda i: F.ascii(F.substring("value", i, F.lit(1))) * ALPHABET + F.ascii(F.substring("value", i + 1, F.lit(1))),
    )
    return (
        values.filter(F.length("value") > 1)
        .select(F.explode(pairs).alias("pair"), "weight")
        .groupBy("pair")
        .agg(F.sum("weight").alias("n"))
    )


def labelled_samples(df: DataFrame, ordinary_one_in: int = 16) -> tuple[DataFrame, DataFrame]:
    """Random strings and ordinary identifiers of a corpus with a text column: value and
    weight.

    Values that the patterns match are random strings. Ordinary identifiers are the long
    words, names and numbers outside them. Words without digits are plenty, so one in
    ``ordinary_one_in`` by its hash stands for the others.
    """
    text = F.coalesce("text", F.lit(""))
    found = df.select(F.explode(base_spans(text)).alias("s")).select(
        F.when(F.col("s.kind") == 0, F.regexp_extract("s.value", ASSIGN, 1)).otherwise(F.col("s.value")).alias("value"),
        F.lit(1).alias("weight"),
    )
    rest = F.regexp_replace(text, "|".join(f"(?:{pattern})" for _, pattern in PATTERNS), " ")
    words = df.select(F.explode(F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))).alias("value"))
    words = words.withColumn("weight", F.when(F.col("value").rlike("[0-9]"), 1).otherwise(ordinary_one_in))
    return found, words.filter((F.col("weight") == 1) | (F.pmod(F.xxhash64("value"), F.lit(ordinary_one_in)) == 0))


def likelihood_ratios(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Per pair of characters, the log of how much likelier the second follows
    the first in random strings than in ordinary identifiers. The table has
    ``ALPHABET`` squared entries, whatever the samples."""
    pairs = random.sparkSession.range(ALPHABET * ALPHABET).withColumnRenamed("id", "pair")

    def chances(counts: DataFrame, name: str) -> DataFrame:
        following = Window.partitionBy(F.floor(F.col("pair") / ALPHABET))
        n = F.coalesce("n", F.lit(0)) + 0.5
        return pairs.join(counts, "pair", "left").select("pair", F.log(n / F.sum(n).over(following)).alias(name))

    both = chances(pair_counts(random), "random").join(chances(pair_counts(ordinary), "ordinary"), "pair")
    ordered = F.array_sort(F.collect_list(F.struct("pair", (F.col("random") - F.col("ordinary")).alias("ratio"))))
    return both.agg(ordered.getField("ratio").alias("ratios")).head()["ratios"]


def find_secrets(df: DataFrame, ratios: list[float], threshold: float = 0.5) -> DataFrame:
    """Per row of ``df`` (doc_id, text): doc_id, the number of spans per kind,
    ``base`` (the patterns' spans) and ``found`` (all spans), each an array of
    (start, kind, end, value) by start and then kind."""
    # Written as one text, the table is a single constant of the plan.
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def ratio(value: Column) -> Column:
        steps = F.sequence(F.lit(1), F.length(value) - 1)
        code = lambda i: F.ascii(F.substring(value, i, F.lit(1)))
        return F.aggregate(steps, F.lit(0.0), lambda total, i: total + F.get(table, code(i) * ALPHABET + code(i + 1))) / (
            F.length(value) - 1
        )

    text = F.coalesce("text", F.lit(""))
    rows = df.select(F.col("doc_id").cast("long"), base_spans(text).alias("base"), spans(text, len(PATTERNS), CANDIDATE).alias("long"))
    added = F.filter(
        "long",
        lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) & (ratio(s["value"]) > threshold),
    )
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("found"))


def span_text(found: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_report(df: DataFrame, ratios: list[float], threshold: float = 0.5) -> DataFrame:
    """Per row: doc_id, counts of the patterns' spans, a SHA-256 of their places
    and the places of all spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(df, ratios, threshold).select(
        "doc_id",
        *(count(kind).alias(f"n_{name}") for kind, (name, _) in enumerate(PATTERNS)),
        F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("found")).alias("spans"),
    )
