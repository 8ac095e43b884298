"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    length,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from hopboard.llm.expressions import text_or_empty
from hopboard.operators.skew import lookup_join
from hopboard.session import task_count
from hopboard.storage import materialize

# Higher rates are split into independent draws and distributed across tasks. Their sum is still Poisson.
MAX_RATE_PER_DRAW = 64


def poisson_quantile(probability: Column, rate: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``. Valid for rates up to 700."""

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + acc["mass"]
        quantile = acc["passed"] + (cdf <= probability).cast("int")
        return struct(
            (acc["mass"] * rate / count).alias("mass"),
            cdf.alias("below"),
            quantile.alias("passed"),
        )

    # The tail probability beyond this count is negligible at double precision.
    max_count = ceil(rate + 9 * sqrt(rate) + 12)
    initial_state = struct(
        exp(-rate).alias("mass"), lit(0.0).alias("below"), lit(0).alias("passed")
    )
    return aggregate(sequence(lit(1), max_count), initial_state, accumulate_cdf)[
        "passed"
    ]


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its total ``characters``, target ``share`` of the mix and mean sampling ``rate``."""
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    source = col("source")
    characters = col("characters")
    if weights is None:
        weight = F.pow(characters, 1 / temperature)
    else:
        by_name = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(by_name)), lit(list(by_name.values()))
        ).cast("map<string, double>")
        weight = when(source.isNull(), weights.get(None)).otherwise(
            try_element_at(weight_map, source)
        )
    sizes = documents.groupBy("source").agg(
        F.sum(length(text_or_empty())).alias("characters")
    )
    sizes = materialize(
        sizes.withColumn("weight", coalesce(when(characters > 0, weight), lit(0.0)))
    )
    total_characters, total_weight = sizes.agg(
        F.sum(characters), F.sum("weight")
    ).first()
    share = col("weight") / (total_weight or 1)
    rate = share * (epochs * (total_characters or 0)) / greatest(characters, lit(1))
    return sizes.select(source, characters, share.alias("share"), rate.alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents (``doc_id``, ``text``, ``source``) to match the target source weights.

    Weights are expected shares of the character count, in an output ``epochs`` times the size of the input. By
    default, a source's weight is its size to the power ``1 / temperature``. If ``weights`` is given, unlisted sources
    get weight 0. Each document's copy count is Poisson-distributed and derived from a hash of the seed, its id and
    its text, so the result is deterministic regardless of partitioning or retries.

    Returns the input columns plus ``copy_id``, which distinguishes copies of a document, and ``shuffle_key``, the
    global sort key. Existing columns with these names are overwritten. A null source is treated as a separate source,
    and a null id is hashed like any other. Null and empty texts have size 0 but are sampled at their source's rate,
    which is 0 if the source has no characters. Duplicate rows each get the same copies. Empty input gives empty output.
    """
    rates = compute_sampling_rates(documents, weights, temperature, epochs)
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    # Duplicate rows share a hash, so use the input partition id to spread them out in the join and the final sort.
    join_key = struct("source").alias("key")
    partition_id = spark_partition_id().alias("origin")
    packed = documents.select(
        join_key, partition_id, doc_hash.alias("identity"), struct("*").alias("row")
    )
    with_rates = lookup_join(
        packed,
        rates.select(join_key, "rate"),
        ["key"],
        salt=struct("identity", "origin"),
    )

    n_draws = greatest(ceil(col("rate") / MAX_RATE_PER_DRAW), lit(1))
    draws = with_rates.withColumn("draw", explode(sequence(lit(0), n_draws - 1)))
    if not rates.filter(n_draws > 1).isEmpty():
        repartitioned = draws.filter(n_draws > 1).repartition(
            task_count(documents.sparkSession), "identity", "draw"
        )
        draws = draws.filter(n_draws == 1).unionByName(repartitioned)

    uniform = shiftrightunsigned(xxhash64("identity", "draw"), 11) / float(1 << 53)
    n_copies = poisson_quantile(uniform, col("rate") / n_draws)
    copies = draws.select("*", posexplode(array_repeat(lit(True), n_copies)))
    copy_id = col("pos") * n_draws + col("draw")
    row = (
        col("row")
        .withField("copy_id", copy_id)
        .withField("shuffle_key", xxhash64(copy_id, "identity"))
    )
    return (
        copies.select(row.alias("row"), "origin")
        .orderBy("row.shuffle_key", "origin")
        .select("row.*")
    )
