"""DuckDB SQL that states what each job returns (the expected results the tests compare with).

Each constant is one DuckDB query over the input tables registered as views
under their own names (``feed_rows``, ``landing_files``, ``run_history``,
``workbook_cells``, ``desk_trades``). The tests run the Spark job and the SQL
on the same small tables and compare the results. The SQL is written
separately from the Spark plans (windows instead of aggregate-and-join,
positional parsing instead of regex groups) so that the two check each other.
"""

from __future__ import annotations

from tradebook.columns import REQUIRED_COLUMNS, TRADE_COLUMNS
from tradebook.functions.numbers import NUMBER_PATTERN
from tradebook.functions.text import UNICODE_WHITESPACE

# The white space set as a DuckDB string expression.
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)

_TEXT = (*TRADE_COLUMNS, "notes")


def _timestamp(t: str) -> str:
    """DuckDB expression: trimmed date text ``t`` as a timestamp, or NULL."""
    return f"""CASE
      WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?$') THEN try(make_timestamp(
        CAST(substr({t}, 1, 4) AS BIGINT), CAST(substr({t}, 6, 2) AS BIGINT), CAST(substr({t}, 9, 2) AS BIGINT),
        coalesce(try_cast(nullif(substr({t}, 12, 2), '') AS BIGINT), 0),
        coalesce(try_cast(nullif(substr({t}, 15, 2), '') AS BIGINT), 0),
        coalesce(try_cast(nullif(substr({t}, 18), '') AS DOUBLE), 0)))
      WHEN regexp_matches({t}, '^\\d{{8}}$') THEN try(make_timestamp(
        CAST(substr({t}, 1, 4) AS BIGINT), CAST(substr({t}, 5, 2) AS BIGINT), CAST(substr({t}, 7, 2) AS BIGINT), 0, 0, 0))
      WHEN regexp_matches({t}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN try(make_timestamp(
        CAST(substr({t}, 7, 4) AS BIGINT), CAST(substr({t}, 1, 2) AS BIGINT), CAST(substr({t}, 4, 2) AS BIGINT), 0, 0, 0))
    END"""


def validated_feed_cte(source: str = "feed_rows", copy_key: tuple[str, ...] = ("source_file", *_TEXT),
                       order: str = "source_file, row_no", presence: bool = True, per_file: bool = False) -> str:
    """A WITH clause defining ``validated`` (every row with ``tags`` and ``wtags``) and ``silver``.

    ``per_file`` makes each source file its own batch: trade ids repeat and
    columns are absent only within a file.
    """
    id_partition = ("source_file",) if per_file else ()
    trims = ",\n    ".join(f"trim(coalesce(CAST(f.{c} AS VARCHAR), ''), ws.w) AS t_{c}" for c in _TEXT)
    copy_part = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in copy_key)
    id_part = ", ".join([*id_partition, "coalesce(trade_id, '')"])
    has = ",\n    ".join(f"count({c}) > 0 AS has_{c}" for c in (*REQUIRED_COLUMNS, "broker", "settlement_date"))
    if not presence:
        has = ",\n    ".join(f"true AS has_{c}" for c in (*REQUIRED_COLUMNS, "broker", "settlement_date"))
    missing = ",\n      ".join(
        f"CASE WHEN NOT pr.has_{c} THEN 'missing_column_{c}' WHEN t_{c} = '' THEN 'missing_{c}' END"
        for c in REQUIRED_COLUMNS
    )
    group = "source_file AS pf,\n    " if per_file else ""
    group_by = " GROUP BY source_file" if per_file else ""
    presence_from = f"FROM {source}{group_by}" if presence else ""
    presence_join = "JOIN presence pr ON pr.pf = p.source_file" if per_file else ", presence pr"
    return f"""WITH ws AS (SELECT {WHITESPACE_SQL} AS w),
presence AS (
  SELECT {group}
    {has}
  {presence_from}
),
base AS (
  SELECT f.*,
    {trims}
  FROM {source} f, ws
),
parsed AS (
  SELECT b.*,
    CASE WHEN regexp_matches(t_quantity, '{NUMBER_PATTERN}') THEN try_cast(t_quantity AS DECIMAL(38, 20)) END AS q,
    CASE WHEN regexp_matches(t_price, '{NUMBER_PATTERN}') THEN try_cast(t_price AS DECIMAL(18, 8)) END AS px,
    {_timestamp('t_trade_date')} AS tts,
    {_timestamp('t_settlement_date')} AS sts,
    row_number() OVER (PARTITION BY {id_part} ORDER BY {order}) AS id_rank,
    row_number() OVER (PARTITION BY {copy_part} ORDER BY {order}) AS copy_rank
  FROM base b
),
tagged AS (
  SELECT p.*,
    list_filter([
      CASE WHEN copy_rank > 1 THEN 'exact_duplicate' END,
      CASE WHEN id_rank > 1 THEN 'duplicate_trade_id' END,
      {missing},
      CASE WHEN t_side <> '' AND t_side NOT IN ('Buy', 'Sell') THEN 'invalid_side' END,
      CASE WHEN t_quantity <> '' AND q IS NULL THEN 'non_numeric_quantity' END,
      CASE WHEN t_price <> '' AND px IS NULL THEN 'non_numeric_price' END,
      CASE WHEN q <= 0 THEN 'non_positive_quantity' END,
      CASE WHEN sts < tts THEN 'settlement_before_trade_date' END,
      CASE WHEN q > 0 AND q <> floor(q) THEN 'non_integer_quantity' END
    ], lambda x: x IS NOT NULL) AS tags,
    list_filter([
      CASE WHEN pr.has_broker AND t_broker = '' THEN 'missing_broker' END,
      CASE WHEN pr.has_settlement_date AND t_settlement_date = '' THEN 'missing_settlement_date' END,
      CASE WHEN t_asset_class <> '' AND t_asset_class NOT IN ('Equity', 'FX', 'Fixed Income')
           THEN 'unknown_asset_class' END
    ], lambda x: x IS NOT NULL) AS wtags0
  FROM parsed p {presence_join}
),
validated AS (
  SELECT *, len(tags) > 0 AS rejected,
    CASE WHEN len(tags) = 0 THEN wtags0 ELSE []::VARCHAR[] END AS wtags,
    array_to_string(list_transform(tags, lambda x: '|REJECT:' || x), '') AS issues
  FROM tagged
),
silver AS (
  SELECT *,
    t_trade_id AS s_trade_id, CAST(tts AS DATE) AS s_trade_date, CAST(sts AS DATE) AS s_settlement_date,
    CAST(q AS BIGINT) AS s_quantity, px AS s_price,
    CAST(CAST(q AS DECIMAL(18, 0)) * px AS DECIMAL(38, 8)) AS s_notional
  FROM validated WHERE NOT rejected
)
"""


VALIDATED_FEED = validated_feed_cte()


def _money(expr: str, name: str) -> str:
    return f"CAST({expr} AS DOUBLE) AS {name}"


VALIDATE_SPLIT_SQL = VALIDATED_FEED + "SELECT source_file, row_no, issues AS validation_issues FROM validated WHERE rejected"

SILVER_BUILD_SQL = VALIDATED_FEED + """SELECT source_file, row_no,
  CASE WHEN rejected THEN 'rejected' ELSE 'valid' END AS outcome,
  issues AS validation_issues,
  array_to_string(wtags, '|') AS warning_reasons
FROM validated"""


def _tag_rows(tag_filter: str, tags: str = "tags") -> str:
    return VALIDATED_FEED + f"""SELECT source_file, row_no, tag FROM (
  SELECT source_file, row_no, unnest({tags}) AS tag FROM validated) WHERE {tag_filter}"""


FLAG_EXACT_DUPLICATES_SQL = _tag_rows("tag = 'exact_duplicate'")
FLAG_DUPLICATE_IDS_SQL = _tag_rows("tag = 'duplicate_trade_id'")
FLAG_INVALID_SIDE_SQL = _tag_rows("tag = 'invalid_side'")
FLAG_NON_NUMERIC_SQL = _tag_rows("tag IN ('non_numeric_quantity', 'non_numeric_price')")
FLAG_NON_POSITIVE_QUANTITY_SQL = _tag_rows("tag = 'non_positive_quantity'")
FLAG_NON_INTEGER_QUANTITY_SQL = _tag_rows("tag = 'non_integer_quantity'")
FLAG_SETTLEMENT_BEFORE_TRADE_SQL = _tag_rows("tag = 'settlement_before_trade_date'")
FLAG_WARNINGS_SQL = _tag_rows("true", "wtags")

FLAG_MISSING_FIELDS_SQL = VALIDATED_FEED + "SELECT source_file, row_no, tag FROM (\n  " + "\n  UNION ALL ".join(
    f"SELECT source_file, row_no, 'missing_{c}' AS tag FROM base WHERE t_{c} = ''" for c in REQUIRED_COLUMNS
) + "\n)"

FLAG_MISSING_COLUMNS_SQL = "SELECT source_file, tag, rows FROM (\n  " + "\n  UNION ALL ".join(
    f"SELECT source_file, 'missing_column_{c}' AS tag, count(*) AS rows FROM feed_rows "
    f"GROUP BY source_file HAVING count({c}) = 0" for c in REQUIRED_COLUMNS
) + "\n)"

REJECTION_SUMMARY_SQL = VALIDATED_FEED + """SELECT tag, count(*) AS row_count, tag || ': ' || count(*) || ' row(s)' AS line
FROM (SELECT unnest(tags) AS tag FROM validated) GROUP BY tag"""

REJECTION_SUMMARY_BY_FILE_SQL = VALIDATED_FEED + """SELECT source_file, tag, count(*) AS row_count
FROM (SELECT source_file, unnest(tags) AS tag FROM validated) GROUP BY source_file, tag"""

WARNING_SUMMARY_SQL = VALIDATED_FEED + """SELECT tag, count(*) AS row_count
FROM (SELECT unnest(wtags) AS tag FROM validated) GROUP BY tag"""

VALIDATION_BY_FILE_SQL = VALIDATED_FEED + """SELECT source_file, count(*) AS bronze_count,
  count(*) FILTER (WHERE NOT rejected) AS valid_count,
  count(*) FILTER (WHERE rejected) AS rejected_count,
  count(*) FILTER (WHERE len(wtags) > 0) AS warning_count,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE NOT rejected) / count(*) END AS valid_rate
FROM validated GROUP BY source_file"""

CLEAN_NUMERICS_SQL = VALIDATED_FEED + "SELECT source_file, row_no, s_quantity AS quantity, CAST(s_price AS DOUBLE) AS price FROM silver"
CLEAN_DATES_SQL = VALIDATED_FEED + "SELECT source_file, row_no, s_trade_date AS trade_date, s_settlement_date AS settlement_date FROM silver"
DERIVE_NOTIONAL_SQL = VALIDATED_FEED + "SELECT source_file, row_no, CAST(s_notional AS DOUBLE) AS notional FROM silver"
TRADE_PNL_SQL = VALIDATED_FEED + """SELECT source_file, row_no, s_trade_id AS trade_id, t_side AS side,
  CAST(s_notional AS DOUBLE) AS notional,
  CAST(CASE WHEN t_side = 'Buy' THEN s_notional WHEN t_side = 'Sell' THEN -s_notional END AS DOUBLE) AS gross_pnl,
  CASE WHEN t_side = 'Buy' THEN s_quantity WHEN t_side = 'Sell' THEN -s_quantity END AS signed_quantity
FROM silver"""

_BUY = "coalesce(sum(s_notional) FILTER (WHERE t_side = 'Buy'), 0)"
_SELL = "coalesce(sum(s_notional) FILTER (WHERE t_side = 'Sell'), 0)"
_BUY_QTY = "coalesce(sum(s_quantity) FILTER (WHERE t_side = 'Buy'), 0)"
_SELL_QTY = "coalesce(sum(s_quantity) FILTER (WHERE t_side = 'Sell'), 0)"

PNL_BY_SYMBOL_SQL = VALIDATED_FEED + f"""SELECT t_symbol AS symbol, t_asset_class AS asset_class, t_currency AS currency,
  {_money(_BUY, 'buy_notional')}, {_money(_SELL, 'sell_notional')},
  {_money('coalesce(sum(s_notional), 0)', 'total_notional')},
  {_money(f'{_SELL} - {_BUY}', 'net_pnl')}, count(*) AS trade_count
FROM silver GROUP BY ALL"""

PNL_BY_TRADER_SQL = VALIDATED_FEED + f"""SELECT t_trader AS trader,
  {_money('coalesce(sum(s_notional), 0)', 'total_notional')}, {_money(f'{_BUY} - {_SELL}', 'net_pnl')},
  count(*) AS trade_count
FROM silver GROUP BY ALL"""

PNL_SUMMARY_SQL = VALIDATED_FEED + f"""SELECT t_asset_class AS asset_class, t_currency AS currency,
  {_money('coalesce(sum(s_notional), 0)', 'total_notional')}, {_money(f'{_BUY} - {_SELL}', 'net_pnl')},
  count(*) AS trade_count
FROM silver GROUP BY ALL"""

PNL_BY_TRADER_CURRENCY_SQL = VALIDATED_FEED + f"""SELECT t_trader AS trader, t_currency AS currency,
  {_money('coalesce(sum(s_notional), 0)', 'total_notional')}, {_money(f'{_BUY} - {_SELL}', 'net_pnl')},
  count(*) AS trade_count
FROM silver GROUP BY ALL"""

COUNTERPARTY_EXPOSURE_SQL = VALIDATED_FEED + f"""SELECT t_counterparty AS counterparty, t_currency AS currency,
  {_money('coalesce(sum(abs(s_notional)), 0)', 'gross_notional')}, {_money(f'{_SELL} - {_BUY}', 'net_cash_flow')},
  count(*) AS trade_count
FROM silver GROUP BY ALL"""

DAILY_PNL_BY_SYMBOL_SQL = VALIDATED_FEED + f"""SELECT s_trade_date AS trade_date, t_symbol AS symbol,
  t_asset_class AS asset_class, t_currency AS currency,
  {_money(_BUY, 'buy_notional')}, {_money(_SELL, 'sell_notional')},
  {_money(f'{_SELL} - {_BUY}', 'net_pnl')}, count(*) AS trade_count
FROM silver GROUP BY ALL"""

POSITIONS_BY_TRADER_SQL = VALIDATED_FEED + f"""SELECT t_symbol AS symbol, t_asset_class AS asset_class,
  t_currency AS currency, t_trader AS trader,
  {_BUY_QTY} AS buy_qty, {_SELL_QTY} AS sell_qty, {_BUY_QTY} - {_SELL_QTY} AS net_position,
  CAST(sum(s_quantity * s_price) FILTER (WHERE t_side = 'Buy') AS DOUBLE)
    / CAST(sum(s_quantity) FILTER (WHERE t_side = 'Buy') AS DOUBLE) AS avg_buy_price,
  CAST(sum(s_quantity * s_price) FILTER (WHERE t_side = 'Sell') AS DOUBLE)
    / CAST(sum(s_quantity) FILTER (WHERE t_side = 'Sell') AS DOUBLE) AS avg_sell_price,
  count(*) AS trade_count
FROM silver GROUP BY ALL"""

_NET_POSITIONS_BODY = f"""SELECT t_symbol AS symbol, t_asset_class AS asset_class, t_currency AS currency,
  {_BUY_QTY} AS buy_qty, {_SELL_QTY} AS sell_qty, {_BUY_QTY} - {_SELL_QTY} AS net_position,
  count(*) AS trade_count
FROM silver GROUP BY ALL"""

NET_POSITIONS_SQL = VALIDATED_FEED + _NET_POSITIONS_BODY

POSITION_SNAPSHOT_SQL = VALIDATED_FEED + f"""SELECT n.*, (SELECT max(s_trade_date) FROM silver) AS as_of_date
FROM ({_NET_POSITIONS_BODY}) n"""

TOP_PNL_SYMBOLS_SQL = VALIDATED_FEED + f""", by_symbol AS ({PNL_BY_SYMBOL_SQL[len(VALIDATED_FEED):]})
SELECT symbol, net_pnl, trade_count FROM by_symbol
ORDER BY abs(net_pnl) DESC, symbol, asset_class, currency LIMIT 5"""

POSITIONS_BY_SIZE_SQL = VALIDATED_FEED + f""", snap AS (SELECT n.*, (SELECT max(s_trade_date) FROM silver) AS as_of_date
  FROM ({_NET_POSITIONS_BODY}) n)
SELECT symbol, net_position, as_of_date,
  row_number() OVER (ORDER BY abs(net_position) DESC, symbol, asset_class, currency) AS position_rank
FROM snap"""

POSITION_HISTORY_SQL = VALIDATED_FEED + f""", daily AS (
  SELECT t_symbol AS symbol, t_asset_class AS asset_class, t_currency AS currency, s_trade_date AS trade_date,
    {_BUY_QTY} - {_SELL_QTY} AS day_net, count(*) AS trade_count
  FROM silver WHERE s_trade_date IS NOT NULL GROUP BY ALL)
SELECT symbol, asset_class, currency, trade_date, day_net,
  CAST(sum(day_net) OVER (PARTITION BY symbol, asset_class, currency ORDER BY trade_date) AS BIGINT) AS net_position,
  trade_count
FROM daily"""

# ---------------------------------------------------------------------------
# Reports on repeated and late trades.

DUPLICATE_TRADE_REPORT_SQL = VALIDATED_FEED + """, firsts AS (
  SELECT coalesce(trade_id, '') AS k, source_file AS first_file, row_no AS first_row_no, NOT rejected AS first_valid
  FROM validated WHERE id_rank = 1),
per_id AS (
  SELECT coalesce(trade_id, '') AS k, count(*) AS rows, count(DISTINCT source_file) AS files,
    count(*) FILTER (WHERE list_contains(tags, 'exact_duplicate')) AS exact_copies
  FROM validated GROUP BY 1 HAVING count(*) >= 2)
SELECT p.k AS trade_id, rows, files, exact_copies, first_file, first_row_no, first_valid
FROM per_id p JOIN firsts f USING (k)"""

_CONTENT = ", ".join(f"coalesce({c}, '')" for c in _TEXT)

CROSS_FILE_RESENDS_SQL = f"""SELECT source_file, row_no, trade_id, original_file, original_row_no FROM (
  SELECT source_file, row_no, trade_id,
    first_value(source_file) OVER w AS original_file, first_value(row_no) OVER w AS original_row_no
  FROM feed_rows
  WINDOW w AS (PARTITION BY {_CONTENT} ORDER BY source_file, row_no))
WHERE source_file <> original_file"""

_TRIMMED = ",\n    ".join(f"trim(coalesce({c}, ''), ws.w) AS {c}" for c in TRADE_COLUMNS)
_OTHERS = [c for c in TRADE_COLUMNS if c != "trade_id"]

AMENDED_TRADES_SQL = f"""WITH ws AS (SELECT {WHITESPACE_SQL} AS w),
t AS (
  SELECT {_TRIMMED}
  FROM feed_rows, ws)
SELECT trade_id, count(DISTINCT [{", ".join(TRADE_COLUMNS)}]) AS versions, count(*) AS rows,
  concat_ws(',', {", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in _OTHERS)}) AS changed_columns
FROM t WHERE trade_id <> ''
GROUP BY trade_id HAVING count(DISTINCT [{", ".join(TRADE_COLUMNS)}]) >= 2"""

LATE_BOOKINGS_SQL = VALIDATED_FEED + """, dated AS (
  SELECT source_file, row_no, s_trade_id AS trade_id, s_trade_date AS trade_date,
    CAST(try_strptime(regexp_extract(source_file, 'trades_(\\d{8})', 1), '%Y%m%d') AS DATE) AS file_date
  FROM silver)
SELECT source_file, row_no, trade_id, trade_date, file_date, CAST(file_date - trade_date AS INTEGER) AS lag_days
FROM dated WHERE trade_date < file_date"""

# ---------------------------------------------------------------------------
# Stored runs.

_COUNTS = """(SELECT count(*) FROM validated) AS bronze_count,
  (SELECT count(*) FROM validated WHERE NOT rejected) AS valid_count,
  (SELECT count(*) FROM validated WHERE rejected) AS rejected_count,
  (SELECT count(*) FROM validated WHERE len(wtags) > 0) AS warning_count"""

_GOLD_COUNTS = {
    "pnl_by_symbol": "(SELECT count(*) FROM (SELECT DISTINCT t_symbol, t_asset_class, t_currency FROM silver))",
    "pnl_by_trader": "(SELECT count(*) FROM (SELECT DISTINCT t_trader FROM silver))",
    "pnl_summary": "(SELECT count(*) FROM (SELECT DISTINCT t_asset_class, t_currency FROM silver))",
    "net_positions": "(SELECT count(*) FROM (SELECT DISTINCT t_symbol, t_asset_class, t_currency FROM silver))",
    "position_snapshot": "(SELECT count(*) FROM (SELECT DISTINCT t_symbol, t_asset_class, t_currency FROM silver))",
}

EOD_BATCH_RUN_SQL = VALIDATED_FEED + "SELECT " + _COUNTS + ",\n  " + ",\n  ".join(
    f"{q} AS {name}_rows" for name, q in _GOLD_COUNTS.items())

GOLD_BUILD_SQL = VALIDATED_FEED + "\n  UNION ALL ".join(
    f"SELECT '{name}' AS dataset, {q} AS row_count" for name, q in _GOLD_COUNTS.items())

CATALOG_PUBLISH_SQL = VALIDATED_FEED + "\n  UNION ALL ".join([
    "SELECT 'bronze_trades' AS table_name, (SELECT count(*) FROM validated) AS row_count",
    "SELECT 'silver_valid', (SELECT count(*) FROM validated WHERE NOT rejected)",
    "SELECT 'silver_rejected', (SELECT count(*) FROM validated WHERE rejected)",
    "SELECT 'silver_warnings', (SELECT count(*) FROM validated WHERE len(wtags) > 0)",
    *[f"SELECT 'gold_{name}', {q}" for name, q in _GOLD_COUNTS.items()],
])

BRONZE_INGEST_SQL = "SELECT source_file, row_no, " + ", ".join(_TEXT) + " FROM feed_rows"

REJECTION_GATE_SQL = VALIDATED_FEED + """SELECT count(*) FILTER (WHERE rejected) AS rejected_count,
  count(*) FILTER (WHERE rejected) > 0 AS aborted FROM validated"""


def _message(b: str, v: str, r: str) -> str:
    return f"""CASE WHEN {b} - ({v} + {r}) = 0
    THEN 'PASS — all ' || format('{{:,}}', {b}) || ' bronze rows accounted for (' || format('{{:,}}', {v})
      || ' valid / ' || format('{{:,}}', {r}) || ' rejected, '
      || format('{{:.1f}}', CASE WHEN {b} = 0 THEN 0.0 ELSE 100.0 * {v} / {b} END) || '% valid rate).'
    ELSE 'FAIL — ' || format('{{:,}}', {b}) || ' bronze rows but only ' || format('{{:,}}', {v} + {r})
      || ' silver rows (' || format('{{:,}}', {b} - ({v} + {r})) || ' unaccounted).' END"""


RECONCILE_SQL = VALIDATED_FEED + f""", c AS (
  SELECT count(*) AS b, count(*) FILTER (WHERE NOT rejected) AS v, count(*) FILTER (WHERE rejected) AS r
  FROM validated)
SELECT b AS bronze_count, v AS valid_count, r AS rejected_count, b - (v + r) AS unaccounted,
  b - (v + r) = 0 AS passed, {_message('b', 'v', 'r')} AS message
FROM c"""

RECONCILE_BY_FILE_SQL = VALIDATED_FEED + f""", c AS (
  SELECT source_file, count(*) AS b, count(*) FILTER (WHERE NOT rejected) AS v,
    count(*) FILTER (WHERE rejected) AS r
  FROM validated GROUP BY source_file)
SELECT source_file, b AS bronze_count, v AS valid_count, r AS rejected_count, b - (v + r) AS unaccounted,
  b - (v + r) = 0 AS passed, {_message('b', 'v', 'r')} AS message
FROM c"""

_DAILY_PARTS = {
    "pnl_by_symbol": "symbol, asset_class, currency, NULL AS trader, buy_notional, sell_notional, "
                     "total_notional, net_pnl, trade_count, NULL AS buy_qty, NULL AS sell_qty, "
                     "NULL AS net_position, NULL AS as_of_date",
    "pnl_by_trader": "NULL, NULL, NULL, trader, NULL, NULL, total_notional, net_pnl, trade_count, "
                     "NULL, NULL, NULL, NULL",
    "pnl_summary": "NULL, asset_class, currency, NULL, NULL, NULL, total_notional, net_pnl, trade_count, "
                   "NULL, NULL, NULL, NULL",
    "net_positions": "symbol, asset_class, currency, NULL, NULL, NULL, NULL, NULL, trade_count, buy_qty, "
                     "sell_qty, net_position, NULL",
    "position_snapshot": "symbol, asset_class, currency, NULL, NULL, NULL, NULL, NULL, trade_count, buy_qty, "
                         "sell_qty, net_position, as_of_date",
}

DAILY_SUMMARY_SQL = VALIDATED_FEED + ",\n".join([
    f", g_pnl_by_symbol AS ({PNL_BY_SYMBOL_SQL[len(VALIDATED_FEED):]})",
    f"g_pnl_by_trader AS ({PNL_BY_TRADER_SQL[len(VALIDATED_FEED):]})",
    f"g_pnl_summary AS ({PNL_SUMMARY_SQL[len(VALIDATED_FEED):]})",
    f"g_net_positions AS ({NET_POSITIONS_SQL[len(VALIDATED_FEED):]})",
    f"g_position_snapshot AS ({POSITION_SNAPSHOT_SQL[len(VALIDATED_FEED):]})",
]) + "\n" + "\nUNION ALL ".join(
    f"SELECT CAST(current_date AS DATE) AS report_date, '{name}' AS dataset, {cols} FROM g_{name}"
    for name, cols in _DAILY_PARTS.items()
)

_FIRST_FILE_FEED = "(SELECT * FROM feed_rows WHERE source_file = (SELECT min(source_file) FROM feed_rows))"

REPROCESS_FILE_SQL = validated_feed_cte(source=_FIRST_FILE_FEED, per_file=True) + """SELECT
  (SELECT min(source_file) FROM feed_rows) AS source_file, """ + _COUNTS

# ---------------------------------------------------------------------------
# Landing listing and run ledger.

_TRADE_FILES = "SELECT path, file_name FROM landing_files WHERE regexp_matches(file_name, '^trades_.*\\.csv$')"
_RECORDS = """SELECT *, regexp_replace(source_file, '^file:', '') AS path FROM (
  SELECT DISTINCT source_file, triggered_at, dry_run, run_id, status, quality_report, reconciliation, error,
    completed_at FROM run_history)"""
_SUCCESS_PATHS = "SELECT DISTINCT regexp_replace(source_file, '^file:', '') AS path FROM run_history WHERE status = 'success'"

NEW_FILES_SQL = f"""SELECT f.path, f.file_name, s.path IS NOT NULL AS processed
FROM ({_TRADE_FILES}) f LEFT JOIN ({_SUCCESS_PATHS}) s ON s.path = f.path"""

FILE_STATUS_BOARD_SQL = f"""WITH r AS ({_RECORDS}),
latest AS (
  SELECT path, status FROM (
    SELECT path, status, row_number() OVER (PARTITION BY path ORDER BY triggered_at DESC, status DESC) AS rn
    FROM r) WHERE rn = 1),
agg AS (
  SELECT path, count(*) AS attempts, max(triggered_at) FILTER (WHERE status = 'success') AS last_success_at
  FROM r GROUP BY path)
SELECT f.path, coalesce(a.attempts, 0) AS attempts, l.status AS latest_status, a.last_success_at,
  a.last_success_at IS NOT NULL AS processed
FROM ({_TRADE_FILES}) f LEFT JOIN agg a ON a.path = f.path LEFT JOIN latest l ON l.path = f.path"""

RETRY_QUEUE_SQL = f"""WITH r AS ({_RECORDS}),
agg AS (
  SELECT path, count(*) FILTER (WHERE status IN ('failed', 'error')) AS failures,
    count(*) FILTER (WHERE status = 'success') AS successes
  FROM r GROUP BY path),
last AS (
  SELECT path, error, triggered_at FROM (
    SELECT path, error, triggered_at,
      row_number() OVER (PARTITION BY path ORDER BY triggered_at DESC, error DESC NULLS LAST) AS rn
    FROM r WHERE status IN ('failed', 'error')) WHERE rn = 1)
SELECT f.path, a.failures, l.error AS last_error, l.triggered_at AS last_failed_at
FROM ({_TRADE_FILES}) f JOIN agg a ON a.path = f.path JOIN last l ON l.path = f.path
WHERE a.failures > 0 AND a.successes = 0"""

LEDGER_OUTCOMES_BY_DAY_SQL = f"""WITH r AS ({_RECORDS})
SELECT CAST(triggered_at AS DATE) AS run_date, status, count(*) AS attempts, count(DISTINCT path) AS files
FROM r GROUP BY ALL"""

LEDGER_CHECK_FAILURES_SQL = f"""WITH r AS ({_RECORDS})
SELECT path, triggered_at, quality_report.passed AS quality_passed, reconciliation.passed AS reconciliation_passed,
  array_to_string(quality_report.empty_tables, ',') AS empty_tables, reconciliation.unaccounted AS unaccounted
FROM r WHERE status = 'success' AND (quality_report.passed = false OR reconciliation.passed = false)"""

RUN_LEDGER_SQL = f"""WITH r AS ({_RECORDS})
SELECT path, triggered_at, completed_at, dry_run, run_id, status,
  reconciliation.bronze_count AS bronze_count, reconciliation.silver_valid_count AS valid_count,
  reconciliation.silver_rejected_count AS rejected_count, reconciliation.unaccounted AS unaccounted,
  reconciliation.passed AS reconciliation_passed, quality_report.passed AS quality_passed,
  array_to_string(quality_report.empty_tables, ',') AS empty_tables, error
FROM r"""

SCHEMA_DRIFT_SQL = f"""WITH ws AS (SELECT {WHITESPACE_SQL} AS w),
f AS (
  SELECT l.file_name, list_transform(string_split(l.header_line, ','), lambda x: trim(x, ws.w)) AS cols
  FROM landing_files l, ws WHERE regexp_matches(l.file_name, '^trades_.*\\.csv$')),
expected AS (SELECT unnest([{", ".join(f"'{c}'" for c in TRADE_COLUMNS)}]) AS c)
SELECT f.file_name AS source_file, e.c AS column, 'missing' AS drift
FROM f, expected e WHERE NOT list_contains(f.cols, e.c)
UNION ALL
SELECT DISTINCT file_name, x, 'extra' FROM (SELECT file_name, unnest(cols) AS x FROM f)
WHERE x NOT IN (SELECT c FROM expected) AND NOT starts_with(x, '_')"""

_NEW_TRADE_FILES = f"""SELECT f.path, f.file_name FROM ({_TRADE_FILES}) f
  WHERE f.path NOT IN ({_SUCCESS_PATHS})"""

DRY_RUN_CYCLE_SQL = f"SELECT path AS source_file, 'dry_run' AS status FROM ({_NEW_TRADE_FILES})"

_NEW_FILE_ROWS = f"(SELECT * FROM feed_rows WHERE source_file IN (SELECT file_name FROM ({_NEW_TRADE_FILES})))"

OPERATIONS_CYCLE_SQL = validated_feed_cte(source=_NEW_FILE_ROWS, per_file=True) + f""", per_file AS (
  SELECT source_file, count(*) AS b, count(*) FILTER (WHERE NOT rejected) AS v,
    count(*) FILTER (WHERE rejected) AS r, count(*) FILTER (WHERE len(wtags) > 0) AS w
  FROM validated GROUP BY source_file)
SELECT n.path AS source_file, 'success' AS status, coalesce(b, 0) AS bronze_count, coalesce(v, 0) AS valid_count,
  coalesce(r, 0) AS rejected_count, coalesce(w, 0) AS warning_count,
  coalesce(b, 0) - coalesce(v, 0) - coalesce(r, 0) AS unaccounted,
  coalesce(b, 0) - coalesce(v, 0) - coalesce(r, 0) = 0 AS reconciliation_passed,
  coalesce(b, 0) > 0 AND coalesce(v, 0) > 0 AND coalesce(r, 0) > 0 AND coalesce(w, 0) > 0 AS quality_passed
FROM ({_NEW_TRADE_FILES}) n LEFT JOIN per_file p ON p.source_file = n.file_name"""

# ---------------------------------------------------------------------------
# Desk database table and workbooks.

SCAN_JDBC_SQL = """SELECT CAST(booking_seq AS VARCHAR) AS booking_seq, trade_id,
  strftime(trade_date, '%Y-%m-%d') AS trade_date, strftime(settlement_date, '%Y-%m-%d') AS settlement_date,
  trader, counterparty, asset_class, symbol, side, CAST(quantity AS VARCHAR) AS quantity,
  CAST(price AS VARCHAR) AS price, currency, broker, status,
  strftime(booked_at, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(booked_at) % 1000000 = 0 THEN ''
    ELSE '.' || lpad(CAST(microsecond(booked_at) % 1000000 AS VARCHAR), 6, '0') END AS booked_at
FROM desk_trades"""

_DESK_VALIDATED = validated_feed_cte(
    source=f"(SELECT *, NULL AS notes, CAST(booking_seq AS BIGINT) AS seq FROM ({SCAN_JDBC_SQL}))",
    copy_key=TRADE_COLUMNS, order="seq", presence=False)

DESK_REJECTIONS_SQL = _DESK_VALIDATED + """SELECT seq AS booking_seq, trade_id, issues AS validation_issues
FROM validated WHERE rejected"""

DATABASE_ROUND_TRIP_SQL = _DESK_VALIDATED + PNL_SUMMARY_SQL[len(VALIDATED_FEED):]

_DATE_FORMAT = "(?i)^[^#0?]*(yy|dd)[^#0?]*$"

SCAN_WORKBOOKS_SQL = f"""WITH c AS (SELECT * FROM workbook_cells WHERE sheet_name = 'Trades'),
h AS (SELECT DISTINCT file_name, col_no, value AS name FROM c WHERE row_no = 1),
b AS (
  SELECT file_name, row_no, col_no,
    CASE WHEN cell_type = 'n' AND regexp_matches(coalesce(number_format, ''), '{_DATE_FORMAT}')
      THEN strftime(DATE '1899-12-30' + CAST(floor(CAST(value AS DOUBLE)) AS INTEGER), '%Y-%m-%d') || ' 00:00:00'
      ELSE value END AS txt
  FROM c WHERE row_no > 1),
named AS (SELECT b.file_name, b.row_no, h.name, b.txt FROM b LEFT JOIN h USING (file_name, col_no)),
piv AS (
  SELECT file_name, row_no, {", ".join(f"max(CASE WHEN name = '{c}' THEN txt END) AS {c}" for c in TRADE_COLUMNS)}
  FROM named GROUP BY file_name, row_no),
has AS (
  SELECT file_name, {", ".join(f"bool_or(name = '{c}') AS has_{c}" for c in TRADE_COLUMNS)}
  FROM h GROUP BY file_name)
SELECT p.file_name, CAST(p.row_no AS BIGINT) AS row_no,
  {", ".join(f"CASE WHEN coalesce(has.has_{c}, false) THEN coalesce(p.{c}, '') END AS {c}" for c in TRADE_COLUMNS)}
FROM piv p LEFT JOIN has USING (file_name)"""

WORKBOOK_INGEST_RUN_SQL = validated_feed_cte(
    source=f"(SELECT file_name AS source_file, row_no, {', '.join(TRADE_COLUMNS)}, NULL AS notes "
           f"FROM ({SCAN_WORKBOOKS_SQL}))") + """SELECT source_file AS file_name, count(*) AS bronze_count,
  count(*) FILTER (WHERE NOT rejected) AS valid_count, count(*) FILTER (WHERE rejected) AS rejected_count,
  count(*) FILTER (WHERE len(wtags) > 0) AS warning_count
FROM validated GROUP BY source_file"""

# ---------------------------------------------------------------------------
# Each landing file as a batch of its own (the incremental path).

PER_FILE_FEED = validated_feed_cte(per_file=True)

PER_FILE_COUNTS_SQL = PER_FILE_FEED + """SELECT source_file, count(*) AS bronze_count,
  count(*) FILTER (WHERE NOT rejected) AS valid_count, count(*) FILTER (WHERE rejected) AS rejected_count,
  count(*) FILTER (WHERE len(wtags) > 0) AS warning_count
FROM validated GROUP BY source_file"""

PER_FILE_PNL_BY_SYMBOL_SQL = PER_FILE_FEED + PNL_BY_SYMBOL_SQL[len(VALIDATED_FEED):]

PER_FILE_NET_POSITIONS_SQL = PER_FILE_FEED + NET_POSITIONS_SQL[len(VALIDATED_FEED):]

PER_FILE_REJECTION_SUMMARY_SQL = PER_FILE_FEED + """SELECT tag, count(*) AS row_count
FROM (SELECT unnest(tags) AS tag FROM validated) GROUP BY tag"""

# ---------------------------------------------------------------------------
# Versions of trades, idle positions, matched lots, run summary.

AMENDMENT_CHAIN_SQL = f"""WITH ws AS (SELECT {WHITESPACE_SQL} AS w),
t AS (SELECT source_file, row_no, {_TRIMMED} FROM feed_rows, ws),
marked AS (
  SELECT *, {", ".join(f"lag({c}) OVER o AS p_{c}" for c in _OTHERS)}, row_number() OVER o AS place
  FROM t WHERE trade_id <> '' WINDOW o AS (PARTITION BY trade_id ORDER BY source_file, row_no)),
numbered AS (
  SELECT *, concat_ws(',', {", ".join(f"CASE WHEN {c} <> p_{c} THEN '{c}' END" for c in _OTHERS)}) AS changed_columns,
    sum(CASE WHEN place = 1 OR changed_columns <> '' THEN 1 ELSE 0 END)
      OVER (PARTITION BY trade_id ORDER BY place) AS version_no
  FROM marked),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY trade_id, version_no) AS row_count,
    max(version_no) OVER (PARTITION BY trade_id) AS last_version,
    row_number() OVER (PARTITION BY trade_id, version_no ORDER BY place) AS in_version
  FROM numbered)
SELECT trade_id, CAST(version_no AS BIGINT) AS version_no, source_file, row_no, row_count, price, status, changed_columns
FROM counted WHERE in_version = 1 AND last_version >= 2"""

STALE_POSITIONS_SQL = VALIDATED_FEED + f""", daily AS (
  SELECT t_symbol AS symbol, t_asset_class AS asset_class, t_currency AS currency, s_trade_date AS trade_date,
    {_BUY_QTY} - {_SELL_QTY} AS day_net
  FROM silver WHERE s_trade_date IS NOT NULL GROUP BY ALL),
instruments AS (
  SELECT symbol, asset_class, currency, CAST(sum(day_net) AS BIGINT) AS net_position,
    max(trade_date) FILTER (WHERE day_net <> 0) AS last_change_date
  FROM daily GROUP BY ALL)
SELECT i.*, (SELECT count(DISTINCT trade_date) FROM daily d
             WHERE i.last_change_date IS NULL OR d.trade_date > i.last_change_date) AS idle_dates
FROM instruments i WHERE idle_dates >= 20"""

# Every trade covers a range of units of its side; what lies past the other side's total is open.
REALISED_PNL_SQL = VALIDATED_FEED + """, ranges AS (
  SELECT t_symbol AS symbol, t_asset_class AS asset_class, t_currency AS currency, t_side AS side, s_price AS price,
    s_quantity AS quantity,
    sum(s_quantity) OVER (PARTITION BY t_symbol, t_asset_class, t_currency, t_side
      ORDER BY s_trade_date NULLS LAST, source_file, row_no ROWS UNBOUNDED PRECEDING) AS upto
  FROM silver),
totals AS (
  SELECT symbol, asset_class, currency, coalesce(sum(quantity) FILTER (WHERE side = 'Buy'), 0) AS bought,
    coalesce(sum(quantity) FILTER (WHERE side = 'Sell'), 0) AS sold, count(*) AS trade_count
  FROM ranges GROUP BY ALL),
split AS (
  SELECT r.*, greatest(0, least(quantity, least(bought, sold) - (upto - quantity))) AS matched
  FROM ranges r JOIN totals USING (symbol, asset_class, currency)),
sums AS (
  SELECT symbol, asset_class, currency,
    sum(CASE WHEN side = 'Sell' THEN 1 ELSE -1 END * CAST(matched AS DECIMAL(18, 0)) * price) AS realised,
    sum(CAST(quantity - matched AS DECIMAL(18, 0)) * price) AS open_value
  FROM split GROUP BY ALL)
SELECT symbol, asset_class, currency, CAST(least(bought, sold) AS BIGINT) AS matched_qty,
  CAST(realised AS DOUBLE) AS realised_pnl, CAST(bought - sold AS BIGINT) AS open_qty,
  CASE WHEN bought <> sold THEN CAST(open_value AS DOUBLE) / CAST(abs(bought - sold) AS DOUBLE) END AS open_avg_price,
  trade_count
FROM totals JOIN sums USING (symbol, asset_class, currency)"""
