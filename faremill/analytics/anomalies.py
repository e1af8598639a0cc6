"""Anomaly reports: label breakdowns, threshold sensitivity, rates and review prioritization."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    inline,
    isnull,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from faremill.analytics.revenue import pickup_borough_or_unknown
from faremill.functions.numbers import exceeds
from faremill.functions.rules import (
    DEFAULT_LIMITS,
    Checks,
    label_checks,
    labels,
    rule_checks,
    upper_limits,
    with_fallback_label,
)
from faremill.functions.times import arrival_date
from faremill.operators.trips import deduplicate_by_offset
from faremill.operators.zones import join_zone_lookup
from faremill.sources.scratch import materialize


def explode_anomaly_labels(anomalies: DataFrame) -> DataFrame:
    """Return one row per anomalous message and anomaly label."""
    labelled = deduplicate_by_offset(anomalies, labels(label_checks()).alias("labels"))
    return labelled.select(
        "msg_offset",
        explode("labels").alias("anomaly_type"),
        F.size("labels").alias("label_count"),
    )


def count_anomaly_labels(anomalies: DataFrame, checks: Checks) -> DataFrame:
    """Count rows per pickup borough and label, with the borough's row count as ``borough_rows``.

    All labels are counted in a single aggregation, which avoids exploding rows by label.
    """
    count_exprs = {
        label: count_if(condition)
        for label, condition in with_fallback_label(checks).items()
    }
    per_borough = anomalies.groupBy(pickup_borough_or_unknown()).agg(
        count("*").alias("borough_rows"),
        *(count_expr.alias(label) for label, count_expr in count_exprs.items()),
    )
    per_label = per_borough.unpivot(
        ["borough", "borough_rows"], None, "anomaly_type", "count"
    )
    return per_label.filter(col("count") > 0).select(
        "borough", "anomaly_type", "count", "borough_rows"
    )


def add_label_totals(counts: DataFrame) -> DataFrame:
    """Add borough subtotals, a grand total and a display order to `count_anomaly_labels` output.

    Subtotals sum label counts, and a trip can have several labels; the grand total counts trips.
    Positions are assigned in a single task, which handles at most twelve rows per borough.
    """
    counts = materialize(counts)
    borough_window = Window.partitionBy("borough").orderBy("anomaly_type")
    borough_trip_count = when(
        row_number().over(borough_window) == 1, col("borough_rows")
    )
    grand_total = counts.select(borough_trip_count.alias("trips")).agg(
        lit("grand_total").alias("row_kind"), zeroifnull(F.sum("trips")).alias("count")
    )
    grouping_sets = [["borough", "anomaly_type"], ["borough"]]
    with_subtotals = counts.groupingSets(grouping_sets, "borough", "anomaly_type").agg(
        when(grouping("anomaly_type") == 1, "subtotal")
        .otherwise("detail")
        .alias("row_kind"),
        F.sum("count").alias("count"),
    )
    display_window = Window.orderBy(
        asc_nulls_last("borough"), isnull("anomaly_type"), desc("count"), "anomaly_type"
    )
    return with_subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        row_number().over(display_window).alias("position"),
        "row_kind",
        "borough",
        "anomaly_type",
        "count",
    )


def label_overlap(anomalies: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and Jaccard similarity of each co-occurring label pair.

    Rows are pre-aggregated by label combination, of which there are at most a few hundred.
    """
    checks = label_checks()
    label_sets = anomalies.groupBy(
        *(check.alias(label) for label, check in checks.items())
    ).count()
    label_counts = {label: when(col(label), col("count")) for label in checks}
    pairs = [
        struct(
            lit(a).alias("label_a"),
            lit(b).alias("label_b"),
            F.sum(when(col(a), label_counts[b])).alias("both_count"),
            F.sum(label_counts[a]).alias("a_count"),
            F.sum(label_counts[b]).alias("b_count"),
        )
        for a, b in combinations(sorted(checks), 2)
    ]
    both_count = col("both_count")
    overlap = label_sets.agg(array(*pairs).alias("pairs")).select(inline("pairs"))
    return overlap.filter(both_count > 0).withColumn(
        "jaccard", both_count / (col("a_count") + col("b_count") - both_count)
    )


def limit_sensitivity(
    trips: DataFrame, factors: Sequence[float] = (0.5, 0.75, 1, 1.5, 2)
) -> DataFrame:
    """Count the rows each upper limit would flag when scaled by ``factors``, with the others fixed.

    ``sole_count`` and ``sole_revenue`` cover flagged rows that violate no other rule, i.e. those
    excluded from the reports by this limit alone. Rows are pre-aggregated by combination of
    check results, which has low cardinality.
    """
    checks = rule_checks()
    scenarios = [
        (label, col(measure), float(limit * factor))
        for label, (measure, limit) in upper_limits(DEFAULT_LIMITS).items()
        for factor in factors
    ]
    check_results = trips.groupBy(
        *(violated.alias(label) for label, violated in checks.items()),
        *(
            exceeds(value, limit).alias(f"over_{i}")
            for i, (_, value, limit) in enumerate(scenarios)
        ),
    ).agg(count("*").alias("rows"), F.sum("total_amount").alias("revenue"))
    scenario_structs = [
        struct(
            lit(label).alias("anomaly_type"),
            lit(limit).alias("upper_limit"),
            col(f"over_{i}").alias("flagged"),
            greatest(*(other for other in checks if other != label)).alias(
                "breaks_another"
            ),
        )
        for i, (label, _, limit) in enumerate(scenarios)
    ]

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    flagged = col("flagged")
    is_sole_violation = flagged & ~col("breaks_another")
    return (
        check_results.select("rows", "revenue", inline(array(*scenario_structs)))
        .groupBy("anomaly_type", "upper_limit")
        .agg(
            sum_if("rows", flagged).alias("flagged_count"),
            sum_if("rows", is_sole_violation).alias("sole_count"),
            sum_if("revenue", is_sole_violation).alias("sole_revenue"),
        )
    )


def anomaly_rate_by_vendor_day(trips: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Compute each vendor's daily anomaly rate alongside the daily rate across all vendors."""
    all_trips = trips.select(
        "vendor_id", arrival_date(), lit(False).alias("is_anomaly")
    ).union(anomalies.select("vendor_id", arrival_date(), lit(True)))
    counts = all_trips.groupBy("vendor_id", "arrival_date").agg(
        count_if(~col("is_anomaly")).alias("normal_count"),
        count_if("is_anomaly").alias("anomaly_count"),
    )
    anomaly_count = col("anomaly_count")
    total_count = col("normal_count") + anomaly_count
    day_window = Window.partitionBy("arrival_date")
    return counts.withColumns(
        {
            "anomaly_rate": anomaly_count / total_count,
            "day_rate": F.sum(anomaly_count).over(day_window)
            / F.sum(total_count).over(day_window),
        }
    )


def review_queue(anomalies: DataFrame, zones: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` anomalies by absolute total amount per arrival date and label.

    Spark applies the per-group limit within each task before the shuffle.
    """
    labelled = deduplicate_by_offset(
        anomalies,
        arrival_date(),
        "total_amount",
        "pu_location_id",
        labels(label_checks()).alias("labels"),
    ).withColumn("anomaly_type", explode("labels"))
    rank_window = Window.partitionBy("arrival_date", "anomaly_type").orderBy(
        F.abs("total_amount").desc(), "msg_offset"
    )
    ranked = labelled.withColumn("queue_rank", row_number().over(rank_window))
    queue = ranked.filter(col("queue_rank") <= size)
    return join_zone_lookup(queue, zones, "pu_location_id", pu_zone="zone_name").select(
        "arrival_date",
        "anomaly_type",
        "queue_rank",
        "msg_offset",
        "total_amount",
        "pu_zone",
    )


def review_sample(anomalies: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Draw a simple random sample of ``size`` anomalies per vendor and label, with sampling weights.

    Rows are ranked by a seeded hash, so the sample is independent of row order and task retries.
    """
    stratum_keys = ["vendor_id", "anomaly_type"]
    population = deduplicate_by_offset(
        anomalies, "vendor_id", labels(label_checks()).alias("labels")
    )
    population = population.select(
        "vendor_id", explode("labels").alias("anomaly_type"), "msg_offset"
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    sample_hash = xxhash64(lit(seed), *stratum_keys, "msg_offset")
    sample_window = Window.partitionBy(*stratum_keys).orderBy(sample_hash, "msg_offset")
    sampled = population.withColumn("draw_no", row_number().over(sample_window))
    sampled = sampled.filter(col("draw_no") <= size).join(stratum_sizes, stratum_keys)
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return sampled.select(
        *stratum_keys, "draw_no", "msg_offset", "stratum_size", weight.alias("weight")
    )
