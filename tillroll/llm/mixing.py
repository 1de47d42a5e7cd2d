"""Mix sources to target weights by Poisson replication.

Every source has a mean repetition rate: its target share of the corpus over
its present share.  A document's copies are drawn from a Poisson distribution
with that mean, by inverting it at a uniform number hashed from the document,
so a rerun gives the same corpus.  The copies are then shuffled globally.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.session import ship_code_with_tasks


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """The smallest count worth telling apart, and the distribution function from there on."""
    if not rate > 0:
        return 0, [1.0]
    width = 10 * math.sqrt(rate) + 20
    first = max(0, math.floor(rate - width))
    counts = np.arange(first, math.ceil(rate + width))
    logs = counts * math.log(rate) - rate - np.array([math.lgamma(k + 1) for k in counts])
    return first, np.cumsum(np.exp(logs)).tolist()


def source_rates(docs: DataFrame, weights: dict[str, float] | None, temper: float) -> DataFrame:
    """Mean repetition rate of every source, measured in UTF-8 bytes of text.

    With ``weights``, sources are mixed in those proportions and others get none.
    Without, a source's target share is its present size to the power ``temper``:
    1 leaves the mix as it is, 0 makes all sources equal.
    """
    size = F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1)).cast("double")
    sizes = docs.groupBy("source").agg(size.alias("_size"))
    if weights is None:
        sizes = sizes.withColumn("_weight", F.pow("_size", F.lit(float(temper))))
    else:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        sizes = sizes.withColumn("_weight", F.coalesce(F.try_element_at(table, F.col("source")), F.lit(0.0)))
    sizes = stored(sizes, "source-sizes")
    total = sizes.agg(F.sum("_size"), F.sum("_weight")).first()
    scale = (total[0] or 0.0) / (total[1] or 1.0)
    return sizes.select(F.col("source").alias("_mix_source"),
                        (F.col("_weight") * F.lit(scale) / F.col("_size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temper: float = 0.5,
                seed: int = 17) -> DataFrame:
    """Every document as often as drawn, in random order, with ``rate``, ``copy`` (from 1) and ``shuffle_key``.

    The expected size of the result is that of the input.  A null source is a
    source of its own (weight 0 if ``weights`` are given), null text an empty
    one.  Rows repeated with id and text draw the same count.  Existing columns
    with the added names are replaced.
    """
    ship_code_with_tasks()

    @F.pandas_udf("first int, steps array<double>")
    def steps_of(rates: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_steps(r) for r in rates], columns=["first", "steps"])

    docs = docs.drop("rate", "copy", "shuffle_key")
    rates = stored(source_rates(docs, weights, temper).withColumn("_mix", steps_of("rate")), "source-rates")
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    uniform = (F.shiftrightunsigned(drawn, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    count = F.col("_mix.first") + F.size(F.filter("_mix.steps", lambda step: step < F.col("_mix_uniform")))
    copies = (docs.join(rates, F.col("source").eqNullSafe(F.col("_mix_source")))
              .withColumn("_mix_uniform", uniform).withColumn("_mix_count", count)
              .where("rate > 0 and _mix_count > 0")
              .select(*docs.columns, "rate", F.explode(F.expr("sequence(1, _mix_count)")).alias("copy")))
    key = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("text"), F.col("copy"))
    return copies.withColumn("shuffle_key", key).repartition("shuffle_key").sortWithinPartitions("shuffle_key")
