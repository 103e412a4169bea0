"""Customer matching using a model trained on manually reviewed codes instead of a fixed threshold."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.subsequence import lcs_ratio
from closebook.functions.text import normalize_name
from closebook.operators.name_score import with_name_score
from closebook.operators.skew import salted_join, tiled_join
from closebook.plans.migration.matching import (
    load_customer_tables,
    evaluate_matching,
    with_name_match,
)
from closebook.plans.migration.namesakes import (
    MAX_ID_EDITS,
    generate_homonym_pairs,
    assign_homonym_groups,
)
from closebook.scratch import materialize, materialize_all, materialize_measured
from closebook.sources.lake import Lake

log = logging.getLogger(__name__)

MIN_CONFIDENCE = 0.5
# Above this many customers per spelling, pair them as a homonym group. Affects performance only, not results.
MAX_LISTED_NAMESAKES = 16
# Reviewed codes ending in an even digit form the training set; the other reviewed codes form the test set.
TRAIN_TEST_SPLIT_SQL = r"""CASE WHEN revu IS NOT TRUE THEN 'unlabelled' WHEN cdcli RLIKE r'[02468]\z' THEN 'train' ELSE 'test' END"""
# Features are deliberately coarse so that the training data aggregates into a few weighted rows.
FEATURES = {
    "same_business_id": "(code.business_id = customer.business_id) IS TRUE",
    "other_business_id": f"(levenshtein(code.business_id, customer.business_id) > {MAX_ID_EDITS}) IS TRUE",
    "same_spelling": "(code.spelling = customer.spelling) IS TRUE",
    "name_score": "int(score) / 100",
    "plain_ratio": "int(plain_ratio) / 100",
    "ambiguity": "ceil(log2(rivals))",
    "entered_first": "entered_first",
}


def generate_candidate_pairs(
    legacy: DataFrame, master: DataFrame, labelled_pairs: DataFrame | None = None
) -> DataFrame:
    """Pairs (cdcli, client_id) with their name ``score``, their ``features`` and their ``weight``.

    A code is led to all customers that share its business id, its spelling, its closest
    normalised name, or the id together with either; their number becomes a feature. Customers
    alike in both id and spelling score alike, so only the first and the last entered can win, and
    those two stand for the rest. A clue that many share is cut into tiles for separate tasks.

    Among many customers of one spelling, a pair stands for ``weight`` equal ones (see ``namesakes``).
    One that is ``singled_out`` (cdcli, client_id) stands for itself alone, so that it can take a label.
    """

    def explode_blocking_keys(
        df: DataFrame, id_col: str, name_col: str, closest_name: Column
    ) -> DataFrame:
        attributes = F.struct(
            F.expr(
                r"nullif(regexp_replace(siret, r'^[0\W]+|\W', ''), '') AS business_id"
            ),
            F.expr(f"nullif({name_col}, '') AS spelling"),
            normalize_name(name_col).alias("name"),
            F.nullif(closest_name, F.lit("")).alias("closest"),
        )
        id_key, spelling_key, name_key = (
            "'#' || traits.business_id",
            "'=' || traits.spelling",
            "'~' || traits.closest",
        )
        keys_sql = f"array({id_key}, {spelling_key}, {name_key}, {id_key} || {spelling_key}, {id_key} || {name_key})"
        records = materialize(df.select(id_col, attributes.alias("traits")))
        return records.selectExpr("*", f"explode(array_compact({keys_sql})) AS clue")

    codes = explode_blocking_keys(
        with_name_match(legacy, master), "cdcli", "rscli", F.col("match")
    ).withColumnRenamed("traits", "code")
    customers = explode_blocking_keys(
        master, "client_id", "libelle", normalize_name("libelle")
    ).withColumnRenamed("traits", "customer")
    block_stats = customers.groupBy("clue").agg(
        F.expr("min(client_id) AS first_id"), F.expr("count(*) AS rivals")
    )
    id_bounds = customers.groupBy("clue", "customer").agg(
        F.expr("array(min(client_id), max(client_id)) AS ends")
    )
    representatives = id_bounds.selectExpr(
        "clue", "customer", "explode(array_distinct(ends)) AS client_id"
    )
    candidates = materialize(
        salted_join(representatives, block_stats, ["clue"], unfiltered=customers)
    )
    pairs = (
        _join_on_blocking_keys(codes, candidates, labelled_pairs)
        .groupBy("cdcli", "client_id", "code", "customer")
        .agg(
            *map(
                F.expr,
                (
                    "min(rivals) AS rivals",
                    "every(is_first) AS entered_first",
                    "max(weight) AS weight",
                ),
            )
        )
    )
    scored = with_name_score(pairs, "code.name", "customer.name")
    features = ", ".join(f"double({expression})" for expression in FEATURES.values())
    return scored.withColumn(
        "plain_ratio", lcs_ratio("code.name", "customer.name")
    ).selectExpr(
        "cdcli", "client_id", "score", f"array({features}) AS features", "weight"
    )


def train_and_predict_matches(legacy: DataFrame, master: DataFrame) -> DataFrame:
    """Return one row (cdcli, subset, client_id, confidence) per legacy customer. Only 'train' labels are used."""
    codes = legacy.selectExpr(
        "cdcli", f"{TRAIN_TEST_SPLIT_SQL} AS subset", "client_crm_id"
    )
    labels = codes.filter("subset = 'train'").select("cdcli", "client_crm_id")
    true_pairs = labels.toDF("cdcli", "client_id")
    pairs = materialize(
        generate_candidate_pairs(
            legacy.select("cdcli", "rscli", "siret"), master, true_pairs
        )
    )
    examples = pairs.join(labels, "cdcli").selectExpr(
        "features", "double(client_id <=> client_crm_id) AS label", "weight"
    )
    best_candidates = (
        pairs.withColumn("confidence", _fit_confidence_model(examples))
        .groupBy("cdcli")
        .agg(F.expr("max(struct(confidence, score, client_id)) AS best"))
    )
    return codes.join(best_candidates, "cdcli", "left").selectExpr(
        "cdcli",
        "subset",
        f"IF(best.confidence >= {MIN_CONFIDENCE}, best.client_id, NULL) AS client_id",
        "coalesce(best.confidence, 0) AS confidence",
    )


def write_learned_matches(
    lake: Lake, legacy: DataFrame, master: DataFrame
) -> DataFrame:
    """Overwrite the learned matches table, and report precision, recall and F1 on the test set."""
    matches = lake.migration.replace(
        "learned_matches", train_and_predict_matches(legacy, master)
    )
    held_out = matches.filter("subset = 'test'").join(
        legacy.select("cdcli", "client_crm_id"), "cdcli"
    )
    quality = lake.reports.replace(
        "learned_match_quality", evaluate_matching(held_out, {"modele": "client_id"})
    )
    log.info("Learned matching on the test codes: %s", quality.first())
    return matches


def learned_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a CRM customer and confidence for each legacy code, using a model trained on reviewed codes."""
    return write_learned_matches(
        Lake.temporary(spark), *load_customer_tables(spark, data_dir)
    )


def _join_on_blocking_keys(
    codes: DataFrame, candidates: DataFrame, labelled_pairs: DataFrame | None
) -> DataFrame:
    """Join codes to candidates on blocking keys, with the block size (``rivals``) and a lowest-id flag (``is_first``)."""
    columns = ("cdcli", "client_id", "code", "customer", "rivals")

    def enumerate_pairs(df: DataFrame) -> DataFrame:
        return tiled_join(codes, df, "clue").selectExpr(
            *columns, "client_id = first_id AS is_first", "1L AS weight"
        )

    # Exclude the first customer of each spelling from its homonym group: its entered_first feature differs.
    homonyms = candidates.filter(
        f"clue LIKE '=%' AND rivals > {MAX_LISTED_NAMESAKES} AND client_id > first_id"
    )
    members, metrics = materialize_measured(
        assign_homonym_groups(homonyms.select("client_id", "customer")),
        members="count(*)",
    )
    if not metrics["members"]:
        return enumerate_pairs(candidates)
    keyed_members = members.withColumn(
        "clue",
        F.expr("explode(array('=' || customer.spelling, '~' || customer.closest))"),
    )
    join_keys = ["clue", "client_id", "customer"]
    homonym_groups = candidates.join(
        keyed_members.filter("rank = 1"), join_keys
    ).select("clue", "crowd", "rivals")
    ungrouped, code_groups = materialize_all(
        candidates.join(keyed_members, join_keys, "anti"),
        codes.join(homonym_groups, "clue")
        .groupBy("cdcli", "code", "crowd")
        .agg(F.expr("min(rivals) AS rivals")),
    )
    return enumerate_pairs(ungrouped).union(
        generate_homonym_pairs(code_groups, members, labelled_pairs).selectExpr(
            *columns, "false", "weight"
        )
    )


def _fit_confidence_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as an expression over ``features``."""
    example_counts = examples.groupBy("features", "label").agg(
        F.expr("sum(weight) AS count")
    )
    weighted, metrics = materialize_measured(
        example_counts, classes="size(collect_set(label))", label="max(label)"
    )
    if metrics["classes"] < 2:
        return F.lit(metrics["label"] or 0.0)
    regression = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-5)
    model = regression.fit(
        weighted.withColumn("features", array_to_vector(F.col("features")))
    )
    # Round the coefficients: summation order is non-deterministic, so their last digits vary between runs.
    terms = (
        f"{weight:.4f}D * features[{index}]"
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.4f}D + {' + '.join(terms)})))")
