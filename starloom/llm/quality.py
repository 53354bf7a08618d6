"""Quality rules as a ledger: every rule is evaluated once, policies are applied to stored bits.

Each document gets its measurements and one bit for every rule that it fails.
A policy is a set of rules, so a new policy version, or the question what one
rule costs, needs only the ledger and no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t\n\x0B\f\r]+"

# A rule's place in this list is its bit. Append only, so that stored ledgers stay valid.
RULES = [
    ("too_few_words", "n_words < 50"),
    ("repeats_itself", "100 * n_repeat_words > 50 * n_words"),
    ("mostly_symbols", "n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("words_too_long", "word_chars > 40 * n_words"),
]
BASE = {"too_few_words", "repeats_itself"}
POLICIES = {
    "base": BASE,
    "v1": BASE | {"mostly_symbols", "repeated_lines", "words_too_long"},
}


def policy_mask(rules: set[str]) -> int:
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in rules)


def bound(value: Column, use) -> Column:
    """use(value), with value computed once however often use names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice.

    Each window is one number, its hash above its position, so that sorting
    brings equal windows together and keeps where they are.
    """
    def covered(w: Column) -> Column:
        count = F.size(w)
        bits = F.length(F.bin(count))
        code = lambda i: F.call_function("shiftleft", F.xxhash64(w[i], w[i + 1], w[i + 2]), bits).bitwiseOR(i.cast("long"))
        same = lambda x, y: F.call_function("shiftright", x, bits) == F.call_function("shiftright", y, bits)
        position = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)

        def total(s: Column) -> Column:
            twice = F.filter(s, lambda x, i: F.when(i > 0, same(x, F.get(s, i - 1))).otherwise(False)
                             | F.when(i < F.size(s) - 1, same(x, F.get(s, i + 1))).otherwise(False))
            start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
            add = lambda a, p: F.struct((p + 3).alias("end"), (a["n"] + 3 - F.greatest(F.lit(0), a["end"] - p)).alias("n"))
            return F.aggregate(F.sort_array(F.transform(twice, position)), start, add, lambda a: a["n"])

        windows = F.transform(F.sequence(F.lit(0), count - 3), code)
        return F.when(count >= 4, bound(F.sort_array(windows), total)).otherwise(F.lit(0).cast("long"))

    return bound(words, covered)


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits per row of docs.

    Words are runs without white space. A null text has no words and no lines
    that count. Repeated rows are measured alike; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    measured = (docs.select("doc_id", text.alias("text"))
                .select("doc_id", F.array_remove(F.split("text", SPACE), "").alias("words"),
                        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                        bound(lines, lambda x: F.struct(
                            F.size(x).cast("long").alias("n"),
                            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"))
                .select("doc_id", F.size("words").cast("long").alias("n_words"),
                        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                        F.col("lines.again").alias("n_dup_lines"), repeated_words(F.col("words")).alias("n_repeat_words"),
                        F.col("lines.n").alias("n_lines")))
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, (_, rule) in enumerate(RULES)]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """Add base_failed and kept, the verdict of a policy version, from the stored bits alone."""
    fails = lambda rules: F.col("failures").bitwiseAND(F.lit(policy_mask(rules)).cast("long")) != 0
    failed = fails(BASE)
    return rows.withColumn("base_failed", failed).withColumn("kept", ~(failed | fails(POLICIES[policy])))


def ablation(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: how many documents fail it, and how many only that rule drops."""
    mask = policy_mask(POLICIES[policy])
    by_bits = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]])
    fails = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (by_bits.withColumn("r", F.explode(rules)).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("only_this")))
