"""A salted join that keeps partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrisk.llm.corpus import store
from stayrisk.operators.bounded import is_small, local_table

ROWS_PER_SALT = 1000
MAX_SALTS = 50_000
MAX_HOT_KEYS = 100_000


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    count_column: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``facts`` to a lookup table with one row per key and its fact count in ``count_column``.

    The lookup table is materialized once, and broadcast if it is small. Otherwise the ``MAX_HOT_KEYS`` most frequent
    keys are salted by a hash of ``salt_by``; no other key can account for more than 1 / ``MAX_HOT_KEYS`` of the facts.
    """
    lookup = store(lookup)
    can_broadcast = is_small(lookup)
    key_hash = F.xxhash64(*on)
    n_salts = F.least(F.ceil(F.col(count_column) / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys = (
        lookup.filter(F.col(count_column) > ROWS_PER_SALT)
        .orderBy(F.desc(count_column))
        .select(key_hash, n_salts)
    )
    records = (
        {"_key": key, "_salts": n}
        for key, n in dict([] if can_broadcast else hot_keys.take(MAX_HOT_KEYS)).items()
    )
    hot_key_lookup = F.broadcast(
        local_table(facts.sparkSession, records, "_key bigint, _salts bigint")
    )
    salts_per_key = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_key_lookup, key_hash == F.col("_key"), "left")
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    salted_facts = add_salt(facts, F.pmod(F.xxhash64(salt_by), salts_per_key))
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_facts.join(
        F.broadcast(replicated_lookup) if can_broadcast else replicated_lookup,
        [*on, "_salt"],
        how,
    ).drop("_salt")
