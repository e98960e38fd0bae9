"""Jobs over shown and clicked recommendations: training set and click predictor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.jobs.common import Tables, output_dir
from cellar.operators.lookups import render_examples
from cellar.plans.click_model import PENALTY, fit_click_model, predict_clicks
from cellar.plans.exposures import EXPOSURE_KEY, exposure_examples
from cellar.sources.sinks import export_lines


def exposure_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every shown item with its label and the features known when it was shown, as training text.

    The rows are stored under ``out_dir`` and their lines exported beside them, into a new folder;
    the job fails if that exists.
    """
    root = output_dir(spark, out_dir, "exposures")
    t = Tables(spark, data_dir)
    examples = render_examples(exposure_examples(t.messages, t.feature_cells))
    examples.write.mode("errorifexists").parquet(f"{root}/examples")
    stored = spark.read.schema(examples.schema).parquet(f"{root}/examples")
    export_lines("vw", stored, f"{root}/lines")
    return stored


_WHOLE = "IN ('BIGINT', 'UBIGINT')"


def _group_sql(kind: str, key: str, ours: str) -> str:
    """Each exposure's text of the features of ``kind`` known at its time."""
    return f"""
SELECT topic_partition, msg_offset, pos, string_agg('| ' || name || ' ' || value || ' ', ' ' ORDER BY name) AS txt
FROM (
  SELECT s.topic_partition, s.msg_offset, s.pos, c.name, c.value, row_number() OVER (
    PARTITION BY s.topic_partition, s.msg_offset, s.pos, c.name
    ORDER BY c.feature_ts DESC, c.written_at DESC, c.value DESC) AS rn
  FROM shown s JOIN feature_cells c ON c.kind = '{kind}' AND c.{key} = s.{ours} AND c.value IS NOT NULL
   AND c.feature_ts <= s.ts AND c.written_at <= to_timestamp(s.ts))
WHERE rn = 1 GROUP BY ALL
"""


EXPOSURE_TRAINING_SET_SQL = f"""
WITH bodies AS (
  SELECT DISTINCT topic, topic_partition, msg_offset,
         CASE WHEN instr(value, '@') > 0 THEN substr(value, instr(value, '@') + 1) ELSE value END AS body
  FROM messages),
valid AS (SELECT * FROM bodies WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
typed AS (
  SELECT topic, topic_partition, msg_offset, body, json_extract_string(body, '$.uid') AS uid,
         CAST(json_extract(body, '$.ts') AS BIGINT) AS ts
  FROM valid WHERE json_type(body, '$.uid') = 'VARCHAR' AND json_type(body, '$.ts') {_WHOLE}),
listed AS (
  SELECT topic_partition, msg_offset, uid, ts, json_extract(body, '$.skus[*]') AS skus
  FROM typed WHERE topic = 'rec_expose' AND json_type(body, '$.skus') = 'ARRAY'),
places AS (
  SELECT topic_partition, msg_offset, uid, ts, unnest(skus) AS sku, unnest(range(len(skus))) AS pos FROM listed),
shown AS (
  SELECT topic_partition, msg_offset, CAST(pos AS INTEGER) AS pos, uid, CAST(sku AS BIGINT) AS sku, ts
  FROM places WHERE json_type(sku) {_WHOLE}),
clicks AS (
  SELECT uid, CAST(json_extract(body, '$.sku') AS BIGINT) AS sku, ts
  FROM typed WHERE topic = 'rec_click' AND json_type(body, '$.sku') {_WHOLE}),
labelled AS (
  SELECT s.*, CAST(EXISTS (
    SELECT 1 FROM clicks c WHERE c.uid = s.uid AND c.sku = s.sku AND c.ts BETWEEN s.ts AND s.ts + 604800) AS INTEGER) AS label
  FROM shown s),
item AS ({_group_sql("item", "item_id", "sku")}),
usr AS ({_group_sql("user", "user_id", "uid")})
SELECT l.topic_partition, l.msg_offset, l.pos, l.uid, l.sku, l.ts, l.label,
       l.label || ' ' || coalesce(item.txt, '') || ' ' || coalesce(usr.txt, '') AS vw
FROM labelled l
LEFT JOIN item USING (topic_partition, msg_offset, pos)
LEFT JOIN usr USING (topic_partition, msg_offset, pos)
"""


def train_click_predictor(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY, out_dir: str | None = None
) -> DataFrame:
    """Fit a click predictor to all exposures and score each of them with it.

    The model is saved as ``model`` under ``out_dir``; a later run loads it with
    ``PipelineModel.load`` and scores new examples by ``predict_clicks``.
    """
    root = output_dir(spark, out_dir, "click-predictor")
    t = Tables(spark, data_dir)
    examples = exposure_examples(t.messages, t.feature_cells)
    examples.write.mode("errorifexists").parquet(f"{root}/examples")
    examples = spark.read.schema(examples.schema).parquet(f"{root}/examples")
    if examples.isEmpty():
        scored = examples.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = predict_clicks(examples, fit_click_model(examples, f"{root}/model", penalty))
    return scored.select(*EXPOSURE_KEY, "label", "probability")
