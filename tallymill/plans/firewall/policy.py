"""Infer firewall block rules from logged decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.addresses import has_port, host_by_protocol, extract_port
from tallymill.operators.aggregates import sum_by
from tallymill.operators.joins import join_dimension
from tallymill.plans.firewall.decisions import with_outcome
from tallymill.sources.workspace import materialize

RULE_FIELDS = ("protocol", "src_ip", "dst_ip", "dst_port")


def _expand_candidate_rules(df: DataFrame) -> DataFrame:
    """Explode each row into one `rule` per non-empty subset of its non-null `values`."""

    def is_selected(index: int) -> Column:
        return F.bit_get("mask", F.lit(index)) == 1

    rule_values = [
        F.when(is_selected(index), F.col("values")[index])
        for index in range(len(RULE_FIELDS))
    ]
    masked = df.withColumn(
        "mask", F.explode(F.lit(list(range(1, 1 << len(RULE_FIELDS)))))
    )
    n_non_null = sum(value.isNotNull().cast("int") for value in rule_values)
    candidates = masked.filter(n_non_null == F.bit_count("mask"))
    return candidates.withColumn("rule", F.array(*rule_values)).drop("mask")


def block_rules(
    trace: DataFrame,
    decisions: DataFrame,
    min_connections: int = 10,
    min_percent: int = 80,
) -> DataFrame:
    """Infer the most general block rules over `RULE_FIELDS`, using null as a wildcard.

    A rule must match at least `min_connections` connections with a decision, of which at least
    `min_percent` percent are blocked. Connections with identical field values are pre-aggregated
    before being exploded into candidate rules.
    """
    protocol = F.col("protocol")
    src = F.col("src")
    dst = F.col("dst")
    port = F.when(has_port(protocol), extract_port(dst))
    values = F.array(
        protocol, host_by_protocol(src, protocol), host_by_protocol(dst, protocol), port
    )
    connections = trace.dropna(subset=["conn_id", "protocol"]).select(
        "conn_id", values.alias("values")
    )
    decided = with_outcome(connections, decisions).filter(F.isnotnull("blocked"))
    connection_counts = decided.groupBy("values").agg(
        F.count("*").alias("n_connections"), F.count_if("blocked").alias("n_blocked")
    )
    n_connections = F.col("n_connections")
    n_blocked = F.col("n_blocked")
    rules = sum_by(_expand_candidate_rules(connection_counts).drop("values"), "rule")
    rules = materialize(
        rules.filter(
            (n_connections >= min_connections)
            & (100 * n_blocked >= min_percent * n_connections)
        ),
        "rules",
    )

    generalizations = _expand_candidate_rules(
        rules.select(F.col("rule").alias("values"))
    ).filter("rule != values")
    redundant_rules = (
        join_dimension(generalizations, rules.select("rule"), "rule", "left_semi")
        .select("values")
        .toDF("rule")
    )
    fields = [
        F.col("rule")[index].alias(name) for index, name in enumerate(RULE_FIELDS)
    ]
    return rules.join(redundant_rules, "rule", "left_anti").select(
        *fields, n_connections, n_blocked
    )
