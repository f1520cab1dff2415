"""Mixing sources to target weights by iterative proportional fitting.

Tokens are counted for every combination of source, language and topic. Each
combination has a rate at which its documents are drawn. Rates are raked: they
are scaled in turn until the tokens drawn from every source, every language and
every topic agree with their targets. Combinations that would need a rate above
1 are taken whole and the others make up for them.

All of this runs as aggregations over the stored combinations, so every source
and language counts, however small and however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matrika.llm.storage import free_name, read_table, stored
from matrika.llm.text_arrays import slices
from matrika.llm.topics import TopicModel, train_topics

#: Columns that are raked.
DIMENSIONS = ("source", "lang", "topic")
#: Powers that temper their shares by default; 1 keeps the corpus' own.
TEMPERING = {"source": 0.7, "lang": 0.7, "topic": 0.9}
#: Share of all tokens that is drawn to tempered shares by default.
DRAWN = 0.6


def _wishes(cells: DataFrame, column: str, shares: Mapping[str, float] | None) -> DataFrame:
    """``column``, its available tokens and ``wish``, its share before anything is capped."""
    totals = cells.groupBy(column).agg(F.sum("tokens").alias("available"))
    if shares is None:
        return totals.withColumn("wish", F.pow("available", F.lit(TEMPERING[column])))
    named = F.lit(None).cast("double")
    if shares:
        named = F.try_element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(column).cast("string"))
    totals = totals.withColumn("named", named)
    rest = totals.where("named is null").agg(F.sum("available")).first()[0] or 0
    # Values without a target share what is left in proportion to their tokens.
    left = max(0.0, 1 - sum(shares.values())) / max(rest, 1)
    return totals.select(column, "available", F.coalesce("named", F.col("available") * left).alias("wish"))


def margin_targets(wishes: DataFrame, size: float) -> DataFrame:
    """``wishes`` with ``wanted`` tokens that sum to ``size`` and never pass what is available.

    What a value can't give is shared out among the others by their wishes.
    """
    level, whole = 0.0, F.lit(False)
    while True:
        row = wishes.agg(F.sum(F.when(whole, F.col("available"))).alias("taken"), F.sum(F.when(~whole, F.col("wish"))).alias("free")).first()
        if not row.free:
            break
        higher = (size - (row.taken or 0)) / row.free
        if higher <= level * (1 + 1e-9):
            break
        level, whole = higher, F.col("wish") * higher >= F.col("available")
    return wishes.withColumn("wanted", F.least(F.col("wish") * level, F.col("available")).cast("double"))


def rake(cells: DataFrame, margins: Mapping[str, DataFrame], rate: float, turns: int = 10, close: float = 5e-3) -> DataFrame:
    """``cells`` (one row for each combination, with ``tokens``) with the ``rate`` to draw at, 1 at most.

    ``margins`` gives each column's values with their ``wanted`` tokens. Turns
    end when every total is within ``close`` of its target, or after ``turns``
    where no rates can meet all targets; the last column then comes closest.
    """
    cells = cells.withColumn("rate", F.lit(float(rate)))
    for _ in range(turns):
        moved = None
        for column, margin in margins.items():
            whole = F.col("rate") >= 1
            drawn = cells.groupBy(column).agg(
                F.sum(F.when(whole, F.col("tokens")).otherwise(0)).alias("taken"),
                F.sum(F.when(whole, 0.0).otherwise(F.col("tokens") * F.col("rate"))).alias("free"),
            )
            grows = (F.col("free") > 0) & (F.col("wanted") > F.col("taken"))
            # Only what isn't taken whole can grow; if that alone is too much, everything shrinks.
            scale = F.when(grows, (F.col("wanted") - F.col("taken")) / F.col("free")).otherwise(
                F.least(F.lit(1.0), F.try_divide("wanted", F.col("taken") + F.col("free")))
            )
            known = margin.select(F.struct(column).alias("value"), "wanted")
            scales = stored(drawn.select(F.struct(column).alias("value"), "taken", "free").join(known, "value").select("value", scale.alias("scale")), "mixture")
            moved = scales.select("scale") if moved is None else moved.unionByName(scales.select("scale"))
            # Equal structs also agree in a NULL value.
            joined = cells.withColumn("value", F.struct(column)).join(scales, "value")
            cells = joined.select(*DIMENSIONS, "tokens", (F.col("rate") * F.col("scale")).alias("rate"))
        cells = stored(cells, "mixture")
        if (moved.agg(F.max(F.abs(F.col("scale") - 1))).first()[0] or 0.0) < close:
            break
    return cells.withColumn("rate", F.least(F.col("rate"), F.lit(1.0)))


def _described(docs: DataFrame, model: TopicModel, topic: str, tokens: str | None = None) -> DataFrame:
    """``docs`` with each text's topic, and its number of words (1 at least) if ``tokens`` names a column."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                topics, sizes = shipped.value.assign(rows.column("text"))
                if tokens is None:
                    yield rows.append_column(topic, topics)
                else:
                    kept = rows.drop_columns(["text"])
                    yield kept.append_column(topic, topics).append_column(tokens, pa.array(sizes.clip(1)))

    kept = docs if tokens is None else docs.drop("text")
    extra = {topic: "int"} | ({tokens: "long"} if tokens else {})
    schema = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in extra.items()}).schema
    return docs.mapInArrow(run, schema)


def _largest_size(wishes: Mapping[str, DataFrame], targets: Mapping[str, Mapping[str, float]], total: int) -> float:
    """The size of the largest sample in which every named value can have its target."""
    size = float(total)
    for column, named in targets.items():
        for row in wishes[column].where(F.col(column).cast("string").isin(list(named))).collect():
            if row.wish:
                size = min(size, row.available / row.wish)
    return size


def draw_mixture(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = 3,
    drawn_share: float | None = None,
) -> DataFrame:
    """Documents drawn so that their tokens meet target shares by source, language and topic.

    ``docs`` has doc_id, text, source and lang. ``targets`` gives the share of
    named values for any of source, lang and topic; all other values of these
    columns and null together get what is left. By default the corpus' own shares are tempered,
    which lifts small ones. Topics are numbers, learned from the
    texts (see ``matrika.llm.topics``). The result has the rows and columns of
    ``docs`` that were drawn, mix_topic and mix_probability; columns of these
    two names are replaced. A document without words counts one token.

    ``drawn_share`` is the share of all tokens to draw. By default it is
    ``DRAWN`` for tempered shares, and as much as the named values suffice for
    with ``targets``. Combinations with too few tokens are taken whole and the
    others make up for them, so a rare one never shrinks the sample.

    Rows equal in doc_id, source and lang are drawn together. An empty table
    gives an empty result.
    """
    docs = docs.drop("mix_topic", "mix_probability")
    model = train_topics(docs)
    counted = _described(docs.select("text", "source", "lang"), model, "topic", "tokens")
    cells = stored(counted.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mixture")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    wishes = {c: stored(_wishes(cells, c, targets[c] if targets else None), "mixture") for c in targets or DIMENSIONS}
    if drawn_share is not None or not targets:
        size = (DRAWN if drawn_share is None else drawn_share) * total
    else:
        size = _largest_size(wishes, targets, total)
    margins = {c: stored(margin_targets(wishes[c], size), "mixture") for c in wishes}
    rates = rake(cells, margins, size / max(total, 1))
    key, rate = free_name(docs, "mix_key"), free_name(docs, "mix_rate")
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "lang"), F.lit(1 << 52)) / (1 << 52)
    # Rounding must not cost a combination that is taken whole any document.
    chance = F.when(F.col("rate") > 1 - 1e-9, 1.0).otherwise(F.col("rate"))
    rates = rates.select(F.struct(*DIMENSIONS).alias(key), chance.alias(rate))
    return (
        _described(docs, model, "mix_topic")
        .withColumn(key, F.struct("source", "lang", F.col("mix_topic").alias("topic")))
        .join(rates, key)
        .where(drawn < F.col(rate))
        .select(*docs.columns, "mix_topic", F.col(rate).alias("mix_probability"))
    )


def run_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents drawn to tempered shares: doc_id, source, lang, topic and mix_probability."""
    drawn = draw_mixture(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang"))
    return drawn.select("doc_id", "source", "lang", F.col("mix_topic").alias("topic"), "mix_probability")
