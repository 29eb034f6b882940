"""Human-readable rules, feature usage and reports for the stored decision tree."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.jobs.classification import USAGE_FOLDER, write_term_usage
from quillprint.jobs.logs import REGRESSION, TREE, accuracy_line
from quillprint.operators import tree_rules
from quillprint.operators.evaluation import Score
from quillprint.plans.inputs import load_tree_tables
from quillprint.plans.scoring import STORED_MODEL_ACCURACY_SQL, stored_model_accuracy
from quillprint.plans.sql_parts import NAMED_NODES_CTE
from quillprint.runtime.parallel import run_concurrently
from quillprint.runtime.workspace import new_scratch_path
from quillprint.sources.sinks import read_named_csv, read_report, write_report

_TREE_TRAVERSAL_CTE = f"""RECURSIVE {NAMED_NODES_CTE},
descent AS (
    SELECT min(node_id) AS node_id, 0 AS depth, '' AS turns, []::VARCHAR[] AS conditions
    FROM tree_nodes
    UNION ALL
    SELECT unnest([left_id, right_id]), depth + 1, turns || unnest(['0', '1']),
           conditions || ['[' || term || '] ' || unnest(['<=', '>']) || ' ' || threshold]
    FROM descent JOIN named_nodes USING (node_id) WHERE is_split),
reached AS (SELECT * FROM descent JOIN named_nodes USING (node_id))"""


def tree_named_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the tree as indented rules, annotating each feature index with its term."""
    return tree_rules.format_tree_rules(*load_tree_tables(spark, data_dir))


TREE_NAMED_RULES_SQL = f"""
WITH {_TREE_TRAVERSAL_CTE},
statements AS (
    SELECT node_id, depth, turns || unnest(['0', '1']) AS place,
           unnest(['If', 'Else']) || ' (feature (' || term_index || ') [' || term || '] '
               || unnest(['<=', '>']) || ' ' || threshold || ')' AS wording
    FROM reached WHERE is_split
    UNION ALL
    SELECT node_id, depth, turns || '0', 'Predict: ' || author || '.0'
    FROM reached WHERE NOT is_split)
SELECT row_number() OVER (ORDER BY place)::INTEGER AS line_no, node_id, depth,
       repeat(' ', depth + 2) || wording AS line
FROM statements"""


def tree_leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each root-to-leaf path as a single decision rule."""
    return tree_rules.format_leaf_rules(*load_tree_tables(spark, data_dir))


TREE_LEAF_RULES_SQL = f"""
WITH {_TREE_TRAVERSAL_CTE}
SELECT node_id AS leaf_id, author AS prediction, depth,
       coalesce(array_to_string(conditions, ' AND '), '') AS rule
FROM reached WHERE NOT is_split"""


def tree_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the tree splits on each term."""
    return tree_rules.feature_usage(*load_tree_tables(spark, data_dir))


TREE_FEATURE_USAGE_SQL = f"""
WITH {NAMED_NODES_CTE}
SELECT term AS feature_name, count(*) AS splits, 2 * count(*) AS "count"
FROM named_nodes WHERE is_split GROUP BY term"""


def top_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 terms that the tree splits on most often."""
    return tree_rules.most_used_features(tree_feature_usage(spark, data_dir))


TOP_TREE_FEATURES_SQL = f"""
SELECT row_number() OVER (ORDER BY splits DESC, feature_name)::INTEGER AS rank, feature_name,
       "count"
FROM ({TREE_FEATURE_USAGE_SQL}) QUALIFY rank <= 20"""


def named_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tree's term usage to one CSV file with a deterministic name and read it back."""
    output_dir = new_scratch_path(spark, "usage")
    write_term_usage(*load_tree_tables(spark, data_dir), output_dir)
    return read_named_csv(
        spark, f"{output_dir}/{USAGE_FOLDER}", "feature_name string, count long"
    )


NAMED_CSV_SINK_SQL = f"""
SELECT feature_name, "count", 'feat_df_0.csv' AS file_name FROM ({TREE_FEATURE_USAGE_SQL})"""


def text_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tree rules and both stored models' accuracy to one text file and read it back."""
    section_builders = (tree_named_rules, _accuracy_lines)
    output_dir = new_scratch_path(spark, "report")
    write_report(
        spark,
        run_concurrently(spark, lambda build: build(spark, data_dir), section_builders),
        output_dir,
    )
    return read_report(spark, output_dir)


TEXT_REPORT_SINK_SQL = f"""
WITH rules AS ({TREE_NAMED_RULES_SQL})
SELECT line_no, line FROM rules
UNION ALL
SELECT ((SELECT count(*) FROM rules) + if(model = 'linear', 1, 2))::INTEGER,
       '[' || if(model = 'linear', 'Logistic Regression', 'Decision Tree')
           || ' Test] Accuracy for Unigram: '
           || coalesce(printf('%.5f', round(accuracy, 5)), 'NaN')
FROM ({STORED_MODEL_ACCURACY_SQL})"""


def _accuracy_lines(spark: SparkSession, data_dir: str) -> list[str]:
    rows = stored_model_accuracy(spark, data_dir).collect()
    scores = {row.model: Score(row.n_rows, row.n_correct) for row in rows}
    return [
        accuracy_line(REGRESSION, "Test", scores["linear"]),
        accuracy_line(TREE, "Test", scores["tree"]),
    ]
