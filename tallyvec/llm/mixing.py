"""Sampling documents so that sources, languages and topics get given shares of the tokens.

Tokens are counted for every combination of source, language and topic. Iterative
proportional fitting then rakes these weights: all weights of a source are scaled so
that they add up to the source's target share, then the same for languages and for
topics, again and again until all three hold. A combination's weight over its own
share of the tokens says how much more or less of it the mixture needs; documents are
kept with a probability in proportion to that, scaled to a budget of tokens. Combinations
that the mixture needs more of than there is are kept whole and do not lower the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Topics by what a text mentions; the first that applies counts.
TOPICS = {
    "legal": r"(?i)\b(?:license|licensed|copyright|warranty)\b",
    "access": r"(?i)\b(?:password|token|secret)\s*=",
    "contact": r"[\w.]@[\w-]+\.|\+[0-9]{1,3} ",
}
#: One of these is in the lower-cased text wherever the topic's pattern occurs. They are looked for first, as that is much cheaper.
HINTS = {"legal": ["license", "copyright", "warranty"], "access": ["password", "token", "secret"], "contact": ["@", "+"]}

#: Up to so many combinations are sent to all tasks (some 10 MB); beyond that, documents are shuffled to them.
MOST_SENT = 100_000


def topic_of(text: Column, topics: dict[str, str] = TOPICS, hints: dict[str, list[str]] = HINTS) -> Column:
    """The first topic whose pattern occurs in the text, else 'general'."""

    def choose(lowered: Column) -> Column:
        choice = F.when(text.isNull(), "general")
        for topic, pattern in topics.items():
            hinted = reduce(Column.__or__, (lowered.contains(h) for h in hints.get(topic, [""])))
            choice = choice.when(hinted & text.rlike(pattern), topic)
        return choice.otherwise("general")

    # as an argument of a lambda function, the lower-cased text is made once
    return F.get(F.transform(F.array(F.lower(text)), choose), F.lit(0))


def damped_targets(cells: DataFrame, name: str, power: float) -> DataFrame:
    """Target shares of a marginal: its share of the tokens to ``power``, made to add up to 1.

    1 keeps the shares as they are; the nearer to 0, the more even they become.
    """
    sums = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("_raised"))
    every = sums.agg(F.sum("_raised").alias("_every"))
    return sums.join(F.broadcast(every)).select(name, (F.col("_raised") / F.col("_every")).alias(f"_{name}_target"))


def rake(cells: DataFrame, names: list[str], rounds: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Fits column ``weight`` of ``cells`` to the targets ``_<name>_target`` of each marginal.

    Stops when no marginal misses a target by more than ``tolerance``, or after
    ``rounds``. The table is checkpointed after each round.
    """
    for _ in range(rounds):
        misses = []
        for name in names:
            sums = cells.groupBy(name).agg(F.sum("weight").alias("_sum"))
            cells = cells.join(sums, name).withColumn(f"_{name}_miss", F.abs(F.col("_sum") - F.col(f"_{name}_target")))
            cells = cells.withColumn("weight", F.col("weight") * F.col(f"_{name}_target") / F.col("_sum")).drop("_sum")
            misses.append(f"_{name}_miss")
        cells = cells.checkpoint()
        if (cells.agg(F.max(F.greatest(*misses))).first()[0] or 0) <= tolerance:
            break
        cells = cells.drop(*misses)
    return cells


def scale_of(fitted: DataFrame, budget: float) -> float:
    """The factor c for which ``min(1, c * _need)`` keeps the share ``budget`` of the tokens.

    Each pass takes the combinations that the last factor keeps whole out of the sum. The
    factor only grows, so it is exact as soon as no further combination is kept whole.
    """
    scale, whole = 0.0, -1
    while True:
        full = F.col("_need") * scale >= 1
        every, kept, rest, count = fitted.agg(
            F.sum("tokens"), F.sum(F.when(full, F.col("tokens")).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)).first()
        if count == whole or not rest:
            return scale
        scale, whole = max(scale, (budget * every - kept) / rest), count


def mix_documents(df: DataFrame, powers: dict[str, float], key: str = "doc_id", text: str = "text",
                  seed: int = 17, budget: float | None = None) -> DataFrame:
    """Adds topic, n_tokens, probability and sampled to every document.

    powers: for each marginal ('source', 'lang', 'topic'), the power that turns its
    present shares into target shares (see ``damped_targets``). n_tokens counts the words
    between white space.

    budget: the share of all tokens to keep, 0 to 1. Combinations too small for their
    fitted share of it keep all their documents, the others a part in exact proportion.
    Without a budget, the combination that the mixture needs most sets the scale: the
    expected shares are exactly the fitted ones, but a single small combination can
    leave little of all others.

    Whether a document is sampled depends on its key, its text, its probability and the
    seed alone.

    Null sources and languages are groups of their own, named ''. Documents without words
    have no weight in the fit and take their combination's probability, or 1 where all
    its documents are empty. An empty table gives an empty result. Columns with
    the names of the added ones are replaced.
    """
    names = list(powers)
    rows = (df.withColumn("topic", topic_of(F.col(text)))
            .withColumn("n_tokens", F.when(F.trim(text) == "", 0).otherwise(F.size(F.split(F.trim(text), r"\s+"))))
            .withColumn("n_tokens", F.when(F.col(text).isNull(), 0).otherwise(F.col("n_tokens")).cast("long")))
    groups = [F.coalesce(F.col(n), F.lit("")).alias(f"_{n}") for n in names]
    cells = (rows.groupBy(*groups).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
             .withColumn("weight", F.col("tokens").cast("double")).checkpoint())
    fitted = cells
    for name in names:
        fitted = fitted.join(damped_targets(cells, f"_{name}", powers[name]), f"_{name}")
    # stored first, as each step of the fit reads the table twice
    fitted = rake(fitted.checkpoint(), [f"_{n}" for n in names]).withColumn("_need", F.col("weight") / F.col("tokens"))
    if budget is None:
        most = fitted.agg(F.max("_need").alias("_most"))
        chance = F.col("_need") / F.col("_most")
        fitted = fitted.join(F.broadcast(most))
    else:
        chance = F.least(F.lit(1.0), F.col("_need") * scale_of(fitted, budget))
    chances = fitted.select(*(f"_{n}" for n in names), chance.alias("probability"))
    if cells.count() <= MOST_SENT:
        chances = F.broadcast(chances)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 40)) / float(1 << 40)
    return (rows.drop("probability", "sampled").select("*", *groups)
            .join(chances, [f"_{n}" for n in names], "left").drop(*(f"_{n}" for n in names))
            .withColumn("probability", F.coalesce("probability", F.lit(1.0)))
            .withColumn("sampled", draw < F.col("probability")))
