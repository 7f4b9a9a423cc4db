"""Reference SQL (DuckDB dialect) stating what the jobs of sparsvm.jobs return.

Each constant is a complete query over the input tables registered as views under
their own names. The shared CTEs restate the parsing rules independently of the
Spark code: a vector line is valid when its trimmed tokens are an id of digits and
key:value tokens with keys in 0..47236; a key repeated in a line keeps its last
value; the bias (key 0 = 1.0) replaces any stored key 0.
"""

# Whitespace class and number pattern of the vector-line format.
_WS = r"[\x00-\x20\x7F]"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

EXAMPLE_ENTRIES_CTE = rf"""
vl AS (
  SELECT line_id, shard,
         string_split_regex(regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+') AS toks
  FROM vector_lines
),
vl_checked AS (
  SELECT line_id, shard, toks,
         toks[1] <> '' AND regexp_full_match(toks[1], '[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
         AND len(list_filter(toks[2:], lambda t: NOT regexp_full_match(t, '[+-]?[0-9]+:{_NUM}(:.*)?'))) = 0
         AND len(list_filter(toks[2:], lambda t:
               coalesce(TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+):', 1) AS INTEGER) NOT BETWEEN 0 AND 47236, true))) = 0
           AS valid
  FROM vl
),
examples AS (
  SELECT line_id, shard, TRY_CAST(toks[1] AS BIGINT) AS doc_id, toks FROM vl_checked WHERE valid
),
raw_entries AS (
  SELECT line_id, unnest(toks[2:]) AS t, unnest(range(1, len(toks))) AS pos FROM examples
),
last_entries AS (
  SELECT line_id,
         CAST(regexp_extract(t, '^([+-]?[0-9]+):', 1) AS INTEGER) AS idx,
         arg_max(CAST(regexp_extract(t, '^[+-]?[0-9]+:([^:]*)', 1) AS DOUBLE), pos) AS value
  FROM raw_entries GROUP BY 1, 2
),
entries AS (
  SELECT x.line_id, e.shard, e.doc_id, x.idx, x.value
  FROM last_entries x JOIN examples e USING (line_id) WHERE x.idx <> 0
  UNION ALL
  SELECT line_id, shard, doc_id, 0 AS idx, 1.0 AS value FROM examples
)"""

TOPICS_CTE = r"""
tl AS (
  SELECT line_id, string_split(regexp_replace(value, ' +$', ''), ' ') AS f FROM topic_lines
),
topics AS (
  SELECT line_id, f[1] AS topic, CAST(f[2] AS BIGINT) AS doc_id FROM tl
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
),
labels AS (SELECT doc_id, bool_or(topic = 'CCAT') AS label FROM topics GROUP BY doc_id)"""

SNAPSHOT_CTE = r"""
snap AS (
  SELECT * FROM weight_snapshots
  WHERE snapshot_id = (SELECT min(snapshot_id) FROM weight_snapshots WHERE len(weights) = 47237)
),
w AS (SELECT CAST(generate_subscripts(weights, 1) - 1 AS INTEGER) AS idx, unnest(weights) AS weight FROM snap)"""

TERMS_CTE = r"""
terms AS (
  SELECT e.line_id, e.shard, e.doc_id,
         sum(e.value * w.weight) AS margin, count(*) AS n_keys,
         sum(w.weight) AS sum_w, sum(w.weight * w.weight) AS sum_w2
  FROM entries e JOIN w USING (idx) GROUP BY 1, 2, 3
),
lterms AS (
  SELECT t.*, l.label, CASE WHEN l.label THEN 1.0 ELSE -1.0 END AS y,
         greatest(0.0, 1.0 - CASE WHEN l.label THEN 1.0 ELSE -1.0 END * t.margin) AS hinge,
         1e-5 * t.sum_w2 / t.n_keys AS penalty,
         t.margin > 0 AS prediction
  FROM terms t JOIN labels l USING (doc_id)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes)


COORDINATE_SUM_COUNT_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT idx, sum(value) AS total, count(*) AS n FROM entries GROUP BY idx"""

COORDINATE_MEAN_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT idx, sum(value) / count(*) AS mean FROM entries GROUP BY idx"""

FEATURE_DOCUMENT_FREQUENCY_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT shard, idx, count(DISTINCT doc_id) AS stories, count(*) AS lines
FROM entries WHERE idx <> 0 GROUP BY shard, idx"""

TOP_K_FEATURES_BY_FREQUENCY_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, idx) AS INTEGER) AS rank, idx, n FROM (
  SELECT idx, count(*) AS n FROM entries WHERE idx <> 0 GROUP BY idx
) ORDER BY n DESC, idx LIMIT 20"""

CORPUS_SHARD_PROFILE_SQL = _with(EXAMPLE_ENTRIES_CTE) + """,
sizes AS (SELECT line_id, count(*) AS size FROM entries GROUP BY line_id)
SELECT c.shard, c.lines, coalesce(v.valid, 0) AS valid, c.lines - coalesce(v.valid, 0) AS quarantined,
       coalesce(v.stories, 0) AS stories, coalesce(v.entries, 0) AS entries,
       v.entries / v.valid AS avg_size, CAST(v.max_size AS INTEGER) AS max_size
FROM (SELECT shard, count(*) AS lines FROM vector_lines GROUP BY shard) c
LEFT JOIN (
  SELECT e.shard, count(*) AS valid, count(DISTINCT e.doc_id) AS stories,
         sum(s.size) AS entries, max(s.size) AS max_size
  FROM examples e JOIN sizes s USING (line_id) GROUP BY e.shard
) v USING (shard)"""

TRAIN_TEST_OVERLAP_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT doc_id, count(*) FILTER (WHERE shard = 'train') AS train_lines,
       count(*) FILTER (WHERE shard <> 'train') AS test_lines
FROM examples GROUP BY doc_id
HAVING count(*) FILTER (WHERE shard = 'train') > 0 AND count(*) FILTER (WHERE shard <> 'train') > 0"""

UNLABELLED_DOCUMENTS_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE) + """
SELECT line_id, doc_id, shard FROM examples WHERE doc_id NOT IN (SELECT doc_id FROM topics)"""

ORPHAN_TOPIC_ASSIGNMENTS_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE) + """
SELECT topic, count(*) AS rows, count(DISTINCT doc_id) AS stories
FROM topics WHERE doc_id NOT IN (SELECT doc_id FROM examples) GROUP BY topic"""

TOPIC_PREVALENCE_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE) + """,
per_doc AS (SELECT doc_id, count(*) AS ex FROM examples GROUP BY doc_id),
total AS (SELECT sum(ex) AS total FROM per_doc WHERE doc_id IN (SELECT doc_id FROM topics))
SELECT p.topic, count(*) AS stories, CAST(coalesce(sum(d.ex), 0) AS BIGINT) AS examples,
       coalesce(sum(d.ex), 0) / (SELECT total FROM total) AS share
FROM (SELECT DISTINCT topic, doc_id FROM topics) p LEFT JOIN per_doc d USING (doc_id)
GROUP BY p.topic"""

DUPLICATE_DOCUMENT_IDS_SQL = _with(EXAMPLE_ENTRIES_CTE) + """,
canon AS (
  SELECT line_id, string_agg(idx || ':' || value, ',' ORDER BY idx) AS c FROM entries GROUP BY line_id
)
SELECT e.doc_id, count(*) AS examples, list_sort(list_distinct(list(e.shard))) AS shards,
       count(DISTINCT c.c) = 1 AS identical
FROM examples e JOIN canon c USING (line_id) GROUP BY e.doc_id HAVING count(*) >= 2"""

VECTOR_SIZE_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT line_id, CAST(count(*) AS INTEGER) AS size FROM entries GROUP BY line_id"""

VECTOR_INDEXES_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT line_id, idx FROM entries"""

SCAN_TOPIC_ASSIGNMENTS_SQL = _with(TOPICS_CTE) + """
SELECT t.line_id, x.line_id IS NOT NULL AS valid, x.topic, x.doc_id
FROM topic_lines t LEFT JOIN topics x USING (line_id)"""

INGEST_TOPIC_ASSIGNMENTS_SQL = _with(TOPICS_CTE) + """
SELECT line_id, topic, doc_id FROM topics"""

TOPIC_LABELS_SQL = _with(TOPICS_CTE) + """
SELECT doc_id, label FROM labels"""

ATTACH_LABELS_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE) + """
SELECT e.line_id, e.doc_id, l.label FROM examples e JOIN labels l USING (doc_id)"""

VECTOR_DOT_SQL = _with(EXAMPLE_ENTRIES_CTE, SNAPSHOT_CTE) + """
SELECT e.line_id, sum(e.value * w.weight) AS dot FROM entries e JOIN w USING (idx) GROUP BY e.line_id"""

SVM_PREDICT_SQL = _with(EXAMPLE_ENTRIES_CTE, SNAPSHOT_CTE) + """
SELECT line_id, margin, margin > 0 AS prediction FROM (
  SELECT e.line_id, sum(e.value * w.weight) AS margin FROM entries e JOIN w USING (idx) GROUP BY e.line_id)"""

SCORE_SHARDS_WITH_SNAPSHOT_SQL = _with(EXAMPLE_ENTRIES_CTE, SNAPSHOT_CTE) + """
SELECT line_id, doc_id, shard, margin, margin > 0 AS prediction FROM (
  SELECT e.line_id, e.doc_id, e.shard, sum(e.value * w.weight) AS margin
  FROM entries e JOIN w USING (idx) GROUP BY 1, 2, 3)"""

REGULARIZER_GRADIENT_SQL = _with(EXAMPLE_ENTRIES_CTE, SNAPSHOT_CTE) + """
SELECT e.line_id, 2 * 1e-5 * sum(w.weight) / count(*) AS r FROM entries e JOIN w USING (idx) GROUP BY e.line_id"""

EVALUATE_SNAPSHOT_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """
SELECT shard, count(*) AS n, sum(hinge) AS hinge, sum(penalty) AS penalty,
       (sum(hinge) + sum(penalty)) / count(*) AS loss,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM lterms GROUP BY shard"""

HINGE_LOSS_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """
SELECT shard, sum(hinge) AS hinge FROM lterms GROUP BY shard"""

REGULARIZER_LOSS_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """
SELECT shard, sum(penalty) AS penalty FROM lterms GROUP BY shard"""

MEAN_OBJECTIVE_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """
SELECT shard, count(*) AS n, sum(hinge) AS hinge, sum(penalty) AS penalty,
       (sum(hinge) + sum(penalty)) / count(*) AS loss
FROM lterms GROUP BY shard"""

ACCURACY_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """
SELECT shard, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM lterms GROUP BY shard"""

CONFUSION_MATRIX_BY_SPLIT_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """
SELECT s.shard, c.label, c.prediction, count(t.line_id) AS n
FROM (SELECT DISTINCT shard FROM lterms) s
CROSS JOIN (VALUES (false, false), (false, true), (true, false), (true, true)) c(label, prediction)
LEFT JOIN lterms t ON t.shard = s.shard AND t.label = c.label AND t.prediction = c.prediction
GROUP BY 1, 2, 3"""

MARGIN_HISTOGRAM_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """
SELECT shard, label, floor(margin / 0.5) * 0.5 AS bin_low, count(*) AS n FROM lterms GROUP BY 1, 2, 3"""

ROC_AUC_BY_SPLIT_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """,
ranked AS (
  SELECT shard, label, rank() OVER (PARTITION BY shard ORDER BY margin) AS r,
         count(*) OVER (PARTITION BY shard, margin) AS ties
  FROM lterms
)
SELECT shard, count(*) FILTER (WHERE label) AS positives, count(*) FILTER (WHERE NOT label) AS negatives,
       CASE WHEN count(*) FILTER (WHERE label) > 0 AND count(*) FILTER (WHERE NOT label) > 0 THEN
         (sum(r + (ties - 1) / 2.0) FILTER (WHERE label)
          - count(*) FILTER (WHERE label) * (count(*) FILTER (WHERE label) + 1) / 2.0)
         / (count(*) FILTER (WHERE label) * count(*) FILTER (WHERE NOT label)) END AS auc
FROM ranked GROUP BY shard"""

EXPLAIN_MISCLASSIFIED_STORIES_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """,
pushes AS (
  SELECT t.line_id, t.doc_id, t.shard, t.label, t.margin, e.idx,
         CASE WHEN t.label THEN -e.value * w.weight ELSE e.value * w.weight END AS push
  FROM lterms t JOIN entries e USING (line_id) JOIN w USING (idx) WHERE t.prediction <> t.label
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY line_id ORDER BY push DESC, idx) AS INTEGER) AS rank FROM pushes)
SELECT line_id, rank, doc_id, shard, label, margin, idx, push FROM ranked WHERE rank <= 10"""

EXAMPLE_GRADIENTS_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """
SELECT e.line_id, e.idx,
       CASE WHEN t.y * t.margin < 1 THEN t.y * e.value ELSE 0.0 END - 2 * 1e-5 * t.sum_w / t.n_keys AS g
FROM entries e JOIN lterms t USING (line_id) WHERE t.shard = 'train'"""

SGD_STEP_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CTE, TERMS_CTE) + """,
g AS (
  SELECT e.idx,
         avg(CASE WHEN t.y * t.margin < 1 THEN t.y * e.value ELSE 0.0 END - 2 * 1e-5 * t.sum_w / t.n_keys) AS step
  FROM entries e JOIN lterms t USING (line_id) WHERE t.shard = 'train' GROUP BY e.idx
)
SELECT w.idx, w.weight + 0.3 * coalesce(g.step, 0.0) AS weight FROM w LEFT JOIN g USING (idx)"""

SWEEP_SETTINGS_SQL = """
SELECT config_id, n_workers * subset_size AS batch_size,
       least(1.0, n_workers * subset_size / 23149.0) AS batch_fraction,
       coalesce(learning_rate, 0.3 * greatest(1.0, least(3.0, n_workers * subset_size / 500.0))) AS learning_rate,
       coalesce("lambda", 1e-5) AS "lambda",
       coalesce(validation_share, 0.1) AS validation_share,
       least(1.0, n_workers * subset_size / 23149.0) * (1 - coalesce(validation_share, 0.1)) * 23149 AS expected_batch
FROM sweep_grid"""

CURRENT_LOSSES_CTE = r"""
cur AS (
  SELECT run_id, epoch,
         arg_max(event_id, (loss_time, event_id)) AS event_id,
         arg_max(n_workers, (loss_time, event_id)) AS n_workers,
         arg_max(subset_size, (loss_time, event_id)) AS subset_size,
         max(loss_time) AS loss_time,
         arg_max(loss_val, (loss_time, event_id)) AS loss_val
  FROM epoch_losses GROUP BY run_id, epoch
)"""

DEDUPE_LOSS_EVENTS_SQL = _with(CURRENT_LOSSES_CTE) + """
SELECT run_id, epoch, event_id, n_workers, subset_size, loss_time, loss_val FROM cur"""

_STOPS = """
pos AS (
  SELECT run_id, epoch, loss_val,
         row_number() OVER w AS p,
         avg(loss_val) OVER (w ROWS BETWEEN 39 PRECEDING AND 20 PRECEDING) AS old,
         avg(loss_val) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS new,
         sum(CASE WHEN isnan(loss_val) THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) AS nans
  FROM cur WHERE loss_val IS NOT NULL
  WINDOW w AS (PARTITION BY run_id ORDER BY epoch)
),
stops AS (
  SELECT run_id, count(*) AS n_losses,
         CAST(min(epoch) FILTER (WHERE p >= 40 AND nans = 0 AND old - new < 0.01) AS INTEGER) AS stop_epoch
  FROM pos GROUP BY run_id
)"""

EARLY_STOPPING_SQL = _with(CURRENT_LOSSES_CTE, _STOPS) + """
SELECT run_id, stop_epoch FROM stops"""

STREAM_EARLY_STOPPING_SQL = _with(CURRENT_LOSSES_CTE, _STOPS) + """
SELECT c.run_id, coalesce(s.n_losses, 0) AS n_losses, CAST(max(c.epoch) AS INTEGER) AS last_epoch, s.stop_epoch
FROM cur c LEFT JOIN stops s USING (run_id) GROUP BY c.run_id, s.n_losses, s.stop_epoch"""

EPOCHS_TO_STOP_BY_CONFIG_SQL = _with(CURRENT_LOSSES_CTE, _STOPS) + """,
runs AS (SELECT run_id, max(epoch) AS epochs_run, any_value(n_workers) AS n_workers,
                any_value(subset_size) AS subset_size FROM cur GROUP BY run_id)
SELECT r.n_workers, r.subset_size, count(*) AS runs, CAST(min(epochs_run) AS INTEGER) AS min_epochs,
       avg(epochs_run) AS avg_epochs, CAST(max(epochs_run) AS INTEGER) AS max_epochs,
       count(s.stop_epoch) AS stopped
FROM runs r LEFT JOIN stops s USING (run_id) GROUP BY 1, 2"""

STREAM_TIME_TO_TARGET_SQL = _with(CURRENT_LOSSES_CTE) + """
SELECT run_id, CAST(min(epoch) FILTER (WHERE loss_val <= 0.25) AS INTEGER) AS epoch,
       (epoch_us(arg_min(loss_time, epoch) FILTER (WHERE loss_val <= 0.25)) - epoch_us(min(loss_time) FILTER (WHERE NOT isnan(loss_val)))) / 1e6 AS elapsed_s
FROM cur WHERE loss_val IS NOT NULL GROUP BY run_id"""

STREAM_WINDOWED_LOSS_SQL = _with(CURRENT_LOSSES_CTE) + """
SELECT run_id, time_bucket(INTERVAL 10 MINUTE, loss_time) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE loss_val IS NOT NULL AND NOT isnan(loss_val)) AS losses,
       avg(loss_val) FILTER (WHERE loss_val IS NOT NULL AND NOT isnan(loss_val)) AS avg_loss,
       min(loss_val) FILTER (WHERE loss_val IS NOT NULL AND NOT isnan(loss_val)) AS min_loss
FROM cur GROUP BY 1, 2"""

LATE_LOSS_EVENTS_SQL = """
WITH ev AS (
  SELECT event_id, min(arrival_time) AS arrival, count(DISTINCT arrival_time) AS arrivals,
         any_value(loss_time) AS loss_time, any_value(n_workers) AS n_workers
  FROM epoch_losses GROUP BY event_id
), l AS (
  SELECT *, (epoch_us(arrival) - epoch_us(loss_time)) / 1e6 AS late FROM ev
)
SELECT n_workers, CASE WHEN late < 1 THEN 'under_1s' WHEN late < 60 THEN '1s_1m'
                       WHEN late < 3600 THEN '1m_1h' ELSE 'over_1h' END AS band,
       count(*) AS events, count(*) FILTER (WHERE arrivals > 1) AS redelivered, max(late) AS max_late_s
FROM l GROUP BY 1, 2"""

SNAPSHOT_SPARSITY_SQL = """
SELECT snapshot_id, CAST(len(weights) AS INTEGER) AS length,
       CAST(len(list_filter(weights, lambda x: x = 0)) AS INTEGER) AS zeros,
       (len(weights) - len(list_filter(weights, lambda x: x = 0))) / len(weights) AS nonzero_share,
       sqrt(list_sum(list_transform(weights, lambda x: x * x))) AS l2,
       list_max(list_transform(weights, lambda x: abs(x))) AS max_abs
FROM weight_snapshots"""

TOP_WEIGHTED_FEATURES_SQL = """
SELECT snapshot_id, CAST(rank AS INTEGER) AS rank, CAST(idx AS INTEGER) AS idx, weight FROM (
  SELECT snapshot_id, idx, weight,
         row_number() OVER (PARTITION BY snapshot_id ORDER BY abs(weight) DESC, idx) AS rank
  FROM (SELECT snapshot_id, unnest(weights) AS weight, generate_subscripts(weights, 1) - 1 AS idx
        FROM weight_snapshots)
  WHERE idx > 0
) WHERE rank <= 10"""

RUNS_CTE = r"""
typed AS (
  SELECT log_id, file_path, body,
         json_valid(body) AND json_type(body) = 'OBJECT' AS ok
  FROM run_logs
),
fields AS (
  SELECT log_id, file_path, body,
         ok
         AND coalesce(json_type(body, '$.start_time') = 'VARCHAR', false)
         AND coalesce(json_type(body, '$.end_time') = 'VARCHAR', false)
         AND coalesce(json_type(body, '$.running_time') = 'VARCHAR', false)
         AND coalesce(json_type(body, '$.running_mode') = 'VARCHAR', false)
         AND coalesce(json_type(body, '$.n_workers') IN ('BIGINT', 'UBIGINT'), false)
         AND coalesce(json_type(body, '$.sync_epochs') IN ('BIGINT', 'UBIGINT'), false)
         AND coalesce(json_type(body, '$.accuracy_train') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)
         AND coalesce(json_type(body, '$.accuracy_val') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)
         AND coalesce(json_type(body, '$.losses_val') = 'ARRAY', false)
         AND regexp_full_match(json_extract_string(body, '$.running_time'), '\s*-?[0-9]+\s*') AS readable
  FROM typed
),
copies AS (
  SELECT f.log_id, f.file_path, f.body,
         CAST(regexp_extract(f.file_path, '_s([0-9]+)\.json$', 1) AS INTEGER) AS subset_size,
         json_extract_string(f.body, '$.running_mode') AS running_mode,
         CAST(json_extract(f.body, '$.n_workers') AS INTEGER) AS n_workers,
         CAST(json_extract(f.body, '$.sync_epochs') AS INTEGER) AS sync_epochs,
         CAST(replace(json_extract_string(f.body, '$.start_time'), 'Z', '') AS TIMESTAMP) AS start_time,
         CAST(replace(json_extract_string(f.body, '$.end_time'), 'Z', '') AS TIMESTAMP) AS end_time,
         CAST(trim(json_extract_string(f.body, '$.running_time')) AS BIGINT) AS running_time,
         CAST(json_extract(f.body, '$.accuracy_train') AS DOUBLE) AS accuracy_train,
         CAST(json_extract(f.body, '$.accuracy_val') AS DOUBLE) AS accuracy_val,
         CAST(json_extract(f.body, '$.accuracy_test') AS DOUBLE) AS accuracy_test,
         list_transform(
           from_json(json_extract(f.body, '$.losses_val'), '[{"time": "VARCHAR", "loss_val": "DOUBLE"}]'),
           lambda e: {'time': CAST(replace(e.time, 'Z', '') AS TIMESTAMP), 'loss_val': e.loss_val}) AS losses_val
  FROM fields f WHERE f.readable
),
runs AS (
  SELECT c.* EXCLUDE (body) FROM copies c
  WHERE c.log_id IN (SELECT min(log_id) FROM copies GROUP BY file_path, body)
),
curves AS (
  SELECT r.log_id, r.running_mode, r.n_workers, r.subset_size, CAST(u.i AS INTEGER) AS epoch,
         (epoch_ms(r.losses_val[u.i].time) - epoch_ms(r.start_time)) / 1000.0 AS elapsed_s,
         r.losses_val[u.i].loss_val AS loss_val
  FROM runs r, (SELECT unnest(range(1, 100001)) AS i) u
  WHERE u.i <= len(r.losses_val)
),
reach AS (
  SELECT r.log_id, r.running_mode, r.n_workers, r.subset_size, r.accuracy_val,
         min(c.epoch) FILTER (WHERE c.loss_val <= 0.25) AS epoch,
         arg_min(c.elapsed_s, c.epoch) FILTER (WHERE c.loss_val <= 0.25) AS elapsed_s
  FROM runs r LEFT JOIN curves c USING (log_id)
  GROUP BY 1, 2, 3, 4, 5
)"""

SCAN_RUN_LOGS_SQL = _with(RUNS_CTE) + """
SELECT log_id, file_path, subset_size, running_mode, n_workers, sync_epochs, start_time, end_time, running_time,
       accuracy_train, accuracy_val, accuracy_test, losses_val FROM runs"""

RUN_LOG_VALIDATION_SQL = _with(RUNS_CTE) + """
SELECT f.log_id,
       CASE WHEN NOT f.readable THEN 'unreadable'
            WHEN f.log_id NOT IN (SELECT min(log_id) FROM fields GROUP BY file_path, body) THEN 'duplicate'
            ELSE 'ok' END AS status,
       CASE WHEN f.readable THEN CAST(json_array_length(f.body, '$.losses_val') AS INTEGER) END AS entries,
       CASE WHEN f.readable THEN coalesce(json_type(f.body, '$.accuracy_test') = 'NULL', true) END AS missing_test
FROM fields f"""

CONVERGENCE_CURVES_SQL = _with(RUNS_CTE) + """
SELECT log_id, running_mode, n_workers, subset_size, epoch, elapsed_s, loss_val FROM curves"""

TIME_TO_TARGET_LOSS_SQL = _with(RUNS_CTE) + """
SELECT log_id, CAST(epoch AS INTEGER) AS epoch, elapsed_s FROM reach"""

BEST_CONFIGURATION_SQL = _with(RUNS_CTE) + """
SELECT running_mode, arg_min(log_id, (-accuracy_val, log_id)) AS log_id,
       arg_min(n_workers, (-accuracy_val, log_id)) AS n_workers,
       arg_min(subset_size, (-accuracy_val, log_id)) AS subset_size,
       max(accuracy_val) AS value
FROM runs WHERE accuracy_val IS NOT NULL AND NOT isnan(accuracy_val) GROUP BY running_mode"""

ACCURACY_TABLE_SQL = _with(RUNS_CTE) + """
SELECT running_mode, n_workers, subset_size, count(*) AS runs, avg(accuracy_train) AS avg_accuracy_train,
       avg(accuracy_val) AS avg_accuracy_val, avg(accuracy_test) AS avg_accuracy_test
FROM runs GROUP BY 1, 2, 3"""

SCALING_SPEEDUP_SQL = _with(RUNS_CTE) + """,
cells AS (
  SELECT running_mode, subset_size, n_workers, count(*) AS runs, count(elapsed_s) AS reached,
         min(elapsed_s) AS best_time_s
  FROM reach GROUP BY 1, 2, 3
),
base AS (
  SELECT running_mode, subset_size, arg_min(best_time_s, n_workers) AS base
  FROM cells WHERE best_time_s IS NOT NULL GROUP BY 1, 2
)
SELECT c.running_mode, c.subset_size, c.n_workers, c.runs, c.reached, c.best_time_s, b.base / c.best_time_s AS speedup
FROM cells c LEFT JOIN base b USING (running_mode, subset_size)"""

UPSERT_RUN_REGISTRY_SQL = _with(RUNS_CTE) + """
SELECT file_path, start_time, max(log_id) AS log_id,
       arg_max(running_mode, log_id) AS running_mode, arg_max(n_workers, log_id) AS n_workers,
       arg_max(subset_size, log_id) AS subset_size,
       CAST(arg_max(len(losses_val), log_id) AS INTEGER) AS epochs_run,
       arg_max(accuracy_val, log_id) AS accuracy_val
FROM copies GROUP BY file_path, start_time"""

FEATURE_MAPS_CTE = r"""
maps AS (
  SELECT line_id, map_from_entries(list({'k': idx, 'v': value})) AS features FROM entries GROUP BY line_id
),
pairs AS (
  SELECT doc_id, min(line_id) AS l1,
         min(line_id) FILTER (WHERE line_id > (SELECT min(x.line_id) FROM examples x WHERE x.doc_id = e.doc_id)) AS l2
  FROM examples e GROUP BY doc_id HAVING count(*) >= 2
)"""

INGEST_VECTOR_SHARDS_SQL = _with(EXAMPLE_ENTRIES_CTE, FEATURE_MAPS_CTE) + """
SELECT e.line_id, e.shard, e.doc_id, m.features FROM examples e JOIN maps m USING (line_id)"""

ADD_BIAS_SQL = _with(EXAMPLE_ENTRIES_CTE, FEATURE_MAPS_CTE) + """
SELECT line_id, features FROM maps"""

VECTOR_ADD_SCALAR_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT line_id, map_from_entries(list({'k': idx, 'v': value + 1.0})) AS features FROM entries GROUP BY line_id"""

VECTOR_SUBTRACT_SCALAR_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT line_id, map_from_entries(list({'k': idx, 'v': value + (-1.0)})) AS features FROM entries GROUP BY line_id"""

VECTOR_SCALE_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT line_id, map_from_entries(list({'k': idx, 'v': value * 2.0})) AS features FROM entries GROUP BY line_id"""

VECTOR_DIVIDE_SCALAR_SQL = _with(EXAMPLE_ENTRIES_CTE) + """
SELECT line_id, map_from_entries(list({'k': idx, 'v': value * (1.0 / 4.0)})) AS features FROM entries GROUP BY line_id"""

VECTOR_ADD_SQL = _with(EXAMPLE_ENTRIES_CTE, FEATURE_MAPS_CTE) + """
SELECT doc_id, map_from_entries(list({'k': idx, 'v': coalesce(a, 0.0) + coalesce(b, 0.0)})) AS features
FROM (
  SELECT p.doc_id, coalesce(f.idx, g.idx) AS idx, f.value AS a, g.value AS b
  FROM pairs p
  LEFT JOIN entries f ON f.line_id = p.l1
  FULL OUTER JOIN entries g ON g.line_id = p.l2 AND g.idx = f.idx
) WHERE doc_id IS NOT NULL GROUP BY doc_id"""

VECTOR_SUBTRACT_SQL = VECTOR_ADD_SQL.replace("coalesce(a, 0.0) + coalesce(b, 0.0)", "coalesce(a, 0.0) - coalesce(b, 0.0)")

LOSS_HISTORY_SQL = _with(CURRENT_LOSSES_CTE) + """
SELECT run_id, CAST(count(*) AS INTEGER) AS n,
       list({'time': loss_time, 'loss_val': loss_val} ORDER BY epoch) AS losses_val
FROM cur WHERE loss_val IS NOT NULL GROUP BY run_id"""

STREAM_LOSS_HISTORY_UPSERT_SQL = _with(CURRENT_LOSSES_CTE) + """
SELECT run_id, arg_max(n_workers, epoch) AS n_workers, arg_max(subset_size, epoch) AS subset_size,
       list({'epoch': epoch, 'time': loss_time, 'loss_val': loss_val} ORDER BY epoch) AS losses
FROM cur WHERE loss_val IS NOT NULL GROUP BY run_id"""

SCAN_SPARSE_VECTORS_SQL = rf"""
WITH sv AS (
  SELECT line_id,
         string_split_regex(regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+') AS toks
  FROM vector_lines
),
svc AS (
  SELECT line_id, toks,
         toks[1] <> '' AND regexp_full_match(toks[1], '[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
         AND len(list_filter(toks[2:], lambda t: NOT regexp_full_match(t, '[+-]?[0-9]+:{_NUM}(:.*)?'))) = 0
         AND len(list_filter(toks[2:], lambda t:
               TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+):', 1) AS INTEGER) IS NULL)) = 0 AS valid
  FROM sv
),
ent AS (SELECT line_id, unnest(toks[2:]) AS t, unnest(range(1, len(toks))) AS pos FROM svc WHERE valid),
last AS (
  SELECT line_id, CAST(regexp_extract(t, '^([+-]?[0-9]+):', 1) AS INTEGER) AS k,
         arg_max(CAST(regexp_extract(t, '^[+-]?[0-9]+:([^:]*)', 1) AS DOUBLE), pos) AS v
  FROM ent GROUP BY 1, 2
),
maps AS (SELECT line_id, map_from_entries(list({{'k': k, 'v': v}})) AS features FROM last GROUP BY line_id)
SELECT s.line_id, s.valid, CASE WHEN s.valid THEN TRY_CAST(s.toks[1] AS BIGINT) END AS doc_id,
       CASE WHEN s.valid THEN coalesce(m.features, MAP(CAST([] AS INTEGER[]), CAST([] AS DOUBLE[]))) END AS features
FROM svc s LEFT JOIN maps m USING (line_id)"""

VECTOR_ADD_DENSE_SQL = _with(EXAMPLE_ENTRIES_CTE) + """,
means AS (SELECT idx, sum(value) / count(*) AS mean FROM entries GROUP BY idx),
pos AS (
  SELECT snapshot_id, unnest(weights) AS w, CAST(generate_subscripts(weights, 1) - 1 AS INTEGER) AS i
  FROM weight_snapshots
)
SELECT p.snapshot_id, list(p.w + coalesce(m.mean, 0.0) ORDER BY p.i) AS weights
FROM pos p LEFT JOIN means m ON m.idx = p.i GROUP BY p.snapshot_id"""

VECTOR_DIVIDE_SQL = _with(EXAMPLE_ENTRIES_CTE, FEATURE_MAPS_CTE) + """
SELECT p.doc_id, map_from_entries(list({'k': f.idx, 'v':
         CASE WHEN coalesce(g.value, 0.0) = 0.0 THEN
              CASE WHEN f.value > 0 THEN CAST('Infinity' AS DOUBLE)
                   WHEN f.value < 0 THEN CAST('-Infinity' AS DOUBLE)
                   ELSE CAST('NaN' AS DOUBLE) END
              ELSE f.value / g.value END})) AS features
FROM pairs p JOIN entries f ON f.line_id = p.l1
LEFT JOIN entries g ON g.line_id = p.l2 AND g.idx = f.idx
GROUP BY p.doc_id"""

SNAPSHOT_CURVE_CTE = """
val AS (
  SELECT e.line_id, e.idx, e.value, l.label FROM entries e JOIN labels l USING (doc_id) WHERE e.shard = 'test_pt0'
),
pos AS (
  SELECT snapshot_id, unnest(weights) AS w, CAST(generate_subscripts(weights, 1) - 1 AS INTEGER) AS i
  FROM weight_snapshots
),
sterms AS (
  SELECT p.snapshot_id, v.line_id, v.label, sum(v.value * p.w) AS margin, count(*) AS n_keys,
         sum(p.w * p.w) AS sum_w2
  FROM val v JOIN pos p ON p.i = v.idx GROUP BY 1, 2, 3
),
sagg AS (
  SELECT snapshot_id,
         (sum(greatest(0.0, 1.0 - CASE WHEN label THEN 1.0 ELSE -1.0 END * margin)) + sum(1e-5 * sum_w2 / n_keys))
           / count(*) AS loss,
         avg(CASE WHEN (margin > 0) = label THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM sterms GROUP BY snapshot_id
),
curve AS (
  SELECT s.snapshot_id, s.run_id, s.epoch,
         CASE WHEN len(s.weights) > (SELECT max(idx) FROM val) THEN a.loss END AS loss,
         CASE WHEN len(s.weights) > (SELECT max(idx) FROM val) THEN a.accuracy END AS accuracy
  FROM weight_snapshots s LEFT JOIN sagg a USING (snapshot_id)
)"""

SNAPSHOT_LOSS_CURVE_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CURVE_CTE) + """
SELECT snapshot_id, run_id, epoch, loss, accuracy FROM curve"""

BEST_SNAPSHOT_PER_RUN_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, SNAPSHOT_CURVE_CTE) + """
SELECT run_id, arg_min(snapshot_id, (loss, snapshot_id)) FILTER (WHERE loss IS NOT NULL) AS snapshot_id,
       arg_min(epoch, (loss, snapshot_id)) FILTER (WHERE loss IS NOT NULL) AS epoch,
       min(loss) AS loss, count(*) AS snapshots
FROM curve GROUP BY run_id HAVING count(loss) > 0"""

RUN_SUMMARY_SQL = _with(EXAMPLE_ENTRIES_CTE, TOPICS_CTE, CURRENT_LOSSES_CTE) + """,
latest AS (
  SELECT run_id, arg_max(snapshot_id, (epoch, snapshot_id)) AS snapshot_id FROM weight_snapshots GROUP BY run_id
),
lpos AS (
  SELECT s.snapshot_id, len(s.weights) AS length, unnest(s.weights) AS w,
         CAST(generate_subscripts(s.weights, 1) - 1 AS INTEGER) AS i
  FROM weight_snapshots s WHERE s.snapshot_id IN (SELECT snapshot_id FROM latest)
),
lab AS (
  SELECT e.line_id, e.idx, e.value, l.label, CASE WHEN e.shard = 'train' THEN 'train' ELSE 'test' END AS part
  FROM entries e JOIN labels l USING (doc_id)
),
margins AS (
  SELECT p.snapshot_id, a.part, a.line_id, a.label, sum(a.value * p.w) AS margin
  FROM lab a JOIN lpos p ON p.i = a.idx GROUP BY 1, 2, 3, 4
),
acc AS (
  SELECT snapshot_id, part, avg(CASE WHEN (margin > 0) = label THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM margins GROUP BY 1, 2
),
maxes AS (SELECT part, max(idx) AS m FROM lab GROUP BY part),
ok AS (
  SELECT s.snapshot_id, x.part, len(s.weights) > x.m AS fits
  FROM weight_snapshots s CROSS JOIN maxes x WHERE s.snapshot_id IN (SELECT snapshot_id FROM latest)
),
cfg AS (
  SELECT run_id, arg_max(n_workers, epoch) AS n_workers, arg_max(subset_size, epoch) AS subset_size,
         CAST(max(epoch) AS INTEGER) AS epochs_run
  FROM cur GROUP BY run_id
)
SELECT l.run_id, l.snapshot_id, c.n_workers, c.subset_size, c.epochs_run,
       (SELECT CASE WHEN o.fits THEN a.accuracy END FROM acc a JOIN ok o USING (snapshot_id, part)
        WHERE a.snapshot_id = l.snapshot_id AND a.part = 'train') AS accuracy_train,
       (SELECT CASE WHEN o.fits THEN a.accuracy END FROM acc a JOIN ok o USING (snapshot_id, part)
        WHERE a.snapshot_id = l.snapshot_id AND a.part = 'test') AS accuracy_test
FROM latest l LEFT JOIN cfg c USING (run_id)"""

ORACLE_SQL = {
    "coordinate_sum_count": COORDINATE_SUM_COUNT_SQL,
    "merge_coordinate_stats": COORDINATE_SUM_COUNT_SQL,
    "stream_coordinate_stats": COORDINATE_SUM_COUNT_SQL,
    "coordinate_mean": COORDINATE_MEAN_SQL,
    "feature_document_frequency": FEATURE_DOCUMENT_FREQUENCY_SQL,
    "top_k_features_by_frequency": TOP_K_FEATURES_BY_FREQUENCY_SQL,
    "corpus_shard_profile": CORPUS_SHARD_PROFILE_SQL,
    "train_test_overlap": TRAIN_TEST_OVERLAP_SQL,
    "unlabelled_documents": UNLABELLED_DOCUMENTS_SQL,
    "orphan_topic_assignments": ORPHAN_TOPIC_ASSIGNMENTS_SQL,
    "topic_prevalence": TOPIC_PREVALENCE_SQL,
    "duplicate_document_ids": DUPLICATE_DOCUMENT_IDS_SQL,
    "vector_size": VECTOR_SIZE_SQL,
    "vector_indexes": VECTOR_INDEXES_SQL,
    "scan_topic_assignments": SCAN_TOPIC_ASSIGNMENTS_SQL,
    "ingest_topic_assignments": INGEST_TOPIC_ASSIGNMENTS_SQL,
    "topic_labels": TOPIC_LABELS_SQL,
    "attach_labels": ATTACH_LABELS_SQL,
    "vector_dot": VECTOR_DOT_SQL,
    "svm_predict": SVM_PREDICT_SQL,
    "score_shards_with_snapshot": SCORE_SHARDS_WITH_SNAPSHOT_SQL,
    "score_new_vector_lines_stream": SCORE_SHARDS_WITH_SNAPSHOT_SQL,
    "regularizer_gradient": REGULARIZER_GRADIENT_SQL,
    "evaluate_snapshot": EVALUATE_SNAPSHOT_SQL,
    "hinge_loss": HINGE_LOSS_SQL,
    "regularizer_loss": REGULARIZER_LOSS_SQL,
    "mean_objective": MEAN_OBJECTIVE_SQL,
    "accuracy": ACCURACY_SQL,
    "confusion_matrix_by_split": CONFUSION_MATRIX_BY_SPLIT_SQL,
    "margin_histogram": MARGIN_HISTOGRAM_SQL,
    "explain_misclassified_stories": EXPLAIN_MISCLASSIFIED_STORIES_SQL,
    "roc_auc_by_split": ROC_AUC_BY_SPLIT_SQL,
    "example_gradients": EXAMPLE_GRADIENTS_SQL,
    "sgd_step": SGD_STEP_SQL,
    "sweep_settings": SWEEP_SETTINGS_SQL,
    "dedupe_loss_events": DEDUPE_LOSS_EVENTS_SQL,
    "early_stopping": EARLY_STOPPING_SQL,
    "stream_early_stopping": STREAM_EARLY_STOPPING_SQL,
    "epochs_to_stop_by_config": EPOCHS_TO_STOP_BY_CONFIG_SQL,
    "stream_time_to_target": STREAM_TIME_TO_TARGET_SQL,
    "stream_windowed_loss": STREAM_WINDOWED_LOSS_SQL,
    "late_loss_events": LATE_LOSS_EVENTS_SQL,
    "snapshot_sparsity": SNAPSHOT_SPARSITY_SQL,
    "top_weighted_features": TOP_WEIGHTED_FEATURES_SQL,
    "scan_run_logs": SCAN_RUN_LOGS_SQL,
    "run_log_validation": RUN_LOG_VALIDATION_SQL,
    "convergence_curves": CONVERGENCE_CURVES_SQL,
    "time_to_target_loss": TIME_TO_TARGET_LOSS_SQL,
    "best_configuration": BEST_CONFIGURATION_SQL,
    "accuracy_table": ACCURACY_TABLE_SQL,
    "scaling_speedup": SCALING_SPEEDUP_SQL,
    "upsert_run_registry": UPSERT_RUN_REGISTRY_SQL,
    "ingest_vector_shards": INGEST_VECTOR_SHARDS_SQL,
    "add_bias": ADD_BIAS_SQL,
    "vector_add_scalar": VECTOR_ADD_SCALAR_SQL,
    "vector_subtract_scalar": VECTOR_SUBTRACT_SCALAR_SQL,
    "vector_scale": VECTOR_SCALE_SQL,
    "vector_divide_scalar": VECTOR_DIVIDE_SCALAR_SQL,
    "vector_add": VECTOR_ADD_SQL,
    "vector_subtract": VECTOR_SUBTRACT_SQL,
    "loss_history": LOSS_HISTORY_SQL,
    "stream_loss_history_upsert": STREAM_LOSS_HISTORY_UPSERT_SQL,
    "scan_sparse_vectors": SCAN_SPARSE_VECTORS_SQL,
    "vector_add_dense": VECTOR_ADD_DENSE_SQL,
    "vector_divide": VECTOR_DIVIDE_SQL,
    "snapshot_loss_curve": SNAPSHOT_LOSS_CURVE_SQL,
    "best_snapshot_per_run": BEST_SNAPSHOT_PER_RUN_SQL,
    "run_summary": RUN_SUMMARY_SQL,
}
