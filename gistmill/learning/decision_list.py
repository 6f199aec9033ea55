"""Decision list classifier (Yarowsky, 1994): each row is labelled by its most reliable matching rule.

Training is a single aggregation and the model is a table, which avoids many passes over token rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.cluster.joins import fits_broadcast
from gistmill.cluster.workspace import write_temp_table
from gistmill.functions import arrays
from gistmill.learning.rule_blocks import (
    BLOCK,
    partition_by_block,
    assign_blocks,
    label_rows,
)
from gistmill.sources.tables import overwrite_table

RULES_SCHEMA = "kind int, clue bigint, label string, reliability double"
# Adjacent rows have similar features, so they are assigned to blocks in runs of 2 ** _RUN_BITS.
_RUN_BITS = 10


@dataclass(frozen=True)
class FeatureTemplate:
    """A combination of columns used as one feature for predicting a label.

    Attributes:
        parts: The columns or expressions that make up the feature.
        doubt: Smoothing pseudo-count of negative examples per rule, which down-weights rare features.
        min_examples: Minimum number of examples required to keep a rule.
        precedence: Priority of the template. A matching rule with higher precedence always wins.
    """

    parts: Sequence[Column | str]
    doubt: float = 1.0
    min_examples: int = 2
    precedence: int = 0


def hash_features(templates: Sequence[FeatureTemplate]) -> list[Column]:
    """Return a rule lookup key per template. The hash includes the template index to keep templates distinct."""
    return [
        F.xxhash64(F.lit(kind), *template.parts)
        for kind, template in enumerate(templates)
    ]


def build_observations(
    templates: Sequence[FeatureTemplate], label: Column
) -> list[Column]:
    """Return an example's observations: one ``struct<kind, clue, label>`` per template."""
    return [
        arrays.make_struct(kind=F.lit(kind), clue=key, label=label)
        for kind, key in enumerate(hash_features(templates))
    ]


def learn_rules(
    examples: DataFrame, templates: Sequence[FeatureTemplate], label: Column, path: str
) -> DataFrame:
    """Write each feature's most frequent label to ``path``. An optional ``weight`` column gives example counts."""
    weight = F.col("weight") if "weight" in examples.columns else F.lit(1)
    observations = F.inline(F.array(*build_observations(templates, F.col("_label"))))
    observations_df = examples.withColumn("_label", label).select(
        weight.alias("weight"), observations
    )
    return learn_rules_from_counts(
        observations_df.groupBy("kind", "clue", "label").agg(
            F.sum("weight").alias("n")
        ),
        templates,
        path,
    )


def learn_rules_from_counts(
    counts: DataFrame, templates: Sequence[FeatureTemplate], path: str
) -> DataFrame:
    """Like ``learn_rules``, but take distinct ``build_observations`` rows with their total weight ``n``."""

    def get_template_attr(name: str) -> Column:
        return F.lit([getattr(template, name) for template in templates])[F.col("kind")]

    reliability = get_template_attr("precedence") + F.abs("best.against") / (
        F.col("n") + get_template_attr("doubt")
    )
    rules = (
        counts.groupBy("kind", "clue")
        .agg(
            F.min(F.struct((-F.col("n")).alias("against"), "label")).alias("best"),
            F.sum("n").alias("n"),
        )
        .filter(
            (F.col("n") >= get_template_attr("min_examples"))
            & F.isnotnull("best.label")
        )
        .select("kind", "clue", "best.label", reliability.alias("reliability"))
    )
    return overwrite_table(rules, path)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read the rules written by ``learn_rules``."""
    return spark.read.schema(RULES_SCHEMA).parquet(path)


def apply_rules(
    df: DataFrame,
    templates: Sequence[FeatureTemplate],
    rules: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add the label of each row's most reliable matching rule as ``output_col``, or null if none matches.

    If ``df`` is already partitioned by block, each block receives only the rules it needs. Otherwise
    the rules are broadcast if small enough, or else ``df`` is materialized and partitioned by block first.
    """
    if BLOCK in df.columns:
        return label_rows(df, hash_features(templates), rules, output_col)
    if not fits_broadcast(rules):
        staged_df = write_temp_table(
            df.withColumn(
                "_run", F.shiftright(F.monotonically_increasing_id(), _RUN_BITS)
            )
        )
        partitioned_df = partition_by_block(
            assign_blocks(staged_df, F.col("_run"), F.lit(1)).drop("_run")
        )
        return label_rows(
            partitioned_df, hash_features(templates), rules, output_col
        ).drop(BLOCK)
    joined_df = df.withColumns(
        {f"_clue{kind}": key for kind, key in enumerate(hash_features(templates))}
    )
    prediction_cols = [f"_verdict{kind}" for kind in range(len(templates))]
    for kind, prediction_col in enumerate(prediction_cols):
        key = f"_clue{kind}"
        template_rules = (
            rules.filter(F.col("kind") == kind)
            .select("clue", F.struct("reliability", "label"))
            .toDF(key, prediction_col)
        )
        joined_df = joined_df.join(F.broadcast(template_rules), key, "left")
    return joined_df.select(
        *df.columns, F.array_max(F.array(*prediction_cols))["label"].alias(output_col)
    )
