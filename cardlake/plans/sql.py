"""DuckDB SQL stating what the main queries return, used to test them.

Each constant is one SELECT over views named after the export tables
(``txn_export``, ``txn_export_merged``, ``txn_restated``).  The text is built
from a few shared fragments so that every statement applies the same typing
rules as the Spark code: strict integers and decimals, strict timestamps read
as UTC, the same NULL rules and the same half-to-even rounding.
"""

from __future__ import annotations

_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_INT}') THEN TRY_CAST({c} AS INTEGER) END AS {c}"


def _dbl(c: str) -> str:
    return (f"CASE WHEN {c} = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match({c}, '{_DEC}') "
            f"THEN TRY_CAST({c} AS DOUBLE) END AS {c}")


def _ts(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_TS}') AND substr({text}, 18, 2) < '60' "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END")


_TYPES = {"zip": _int, "lat": _dbl, "long": _dbl, "city_pop": _int, "unix_time": _int,
          "amt": _dbl, "is_fraud": _int, "merch_lat": _dbl, "merch_long": _dbl}
_TYPED_ORDER = ("ssn cc_num first last gender street city state zip lat long city_pop job dob "
                "acct_num profile trans_num trans_date_trans_time unix_time category amt is_fraud "
                "merchant merch_lat merch_long").split()


def _typed_select(table: str, merged: bool) -> str:
    cols = []
    for c in _TYPED_ORDER:
        if c == "trans_date_trans_time":
            text = "trans_date_trans_time" if merged else "(trans_date || ' ' || trans_time)"
            cols.append(f"{_ts(text)} AS trans_date_trans_time")
        elif c in _TYPES:
            cols.append(_TYPES[c](c))
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {table}"


_ENRICH = (
    "CAST(hour(trans_date_trans_time) AS INTEGER) AS hour_of_day, "
    "coalesce(strftime(trans_date_trans_time, '%a'), 'Unknown') AS day_of_week, "
    "CASE WHEN hour(trans_date_trans_time) < 6 THEN 'Madrugada' "
    "WHEN hour(trans_date_trans_time) < 12 THEN 'Manhã' "
    "WHEN hour(trans_date_trans_time) < 18 THEN 'Tarde' ELSE 'Noite' END AS transaction_period"
)
_CRITICAL_OK = "cc_num IS NOT NULL AND amt IS NOT NULL AND NOT isnan(amt) AND is_fraud IS NOT NULL"


def _fill_dbl(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"


_FILLED = ("ssn, cc_num, first, last, gender, street, coalesce(city, 'Não informado') AS city, "
           "coalesce(state, 'Não informado') AS state, zip, " + _fill_dbl("lat") + ", " + _fill_dbl("long")
           + ", city_pop, job, dob, acct_num, profile, trans_num, trans_date_trans_time, unix_time, "
           "category, amt, is_fraud, coalesce(merchant, 'Desconhecido') AS merchant, "
           + _fill_dbl("merch_lat") + ", " + _fill_dbl("merch_long"))
_CURATED_COLUMNS = ("ssn, cc_num, first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob, "
                    "trans_num, trans_date_trans_time, unix_time, "
                    "CASE WHEN category IS NULL OR category = '' THEN 'desconhecido' ELSE category END AS category, "
                    "amt, is_fraud, merchant, merch_lat, merch_long, hour_of_day, day_of_week, transaction_period")


def _curated_cte(table: str, merged: bool, zscore: bool = True) -> str:
    keep = ("WHERE isfinite(amt) AND (s.sd IS NULL OR s.sd = 0 OR "
            "(amt >= s.m - 3 * s.sd AND amt <= s.m + 3 * s.sd))") if zscore else ""
    return (
        f"typed AS ({_typed_select(table, merged)}), "
        f"enriched AS (SELECT *, {_ENRICH} FROM typed), "
        f"kept AS (SELECT {_FILLED}, hour_of_day, day_of_week, transaction_period FROM enriched WHERE {_CRITICAL_OK}), "
        "stats AS (SELECT avg(amt) FILTER (WHERE isfinite(amt)) AS m, "
        "stddev_samp(amt) FILTER (WHERE isfinite(amt)) AS sd FROM kept), "
        f"curated AS (SELECT {_CURATED_COLUMNS} FROM kept CROSS JOIN stats s {keep})"
    )


CURATED_CTE = _curated_cte("txn_export", merged=False)

CURATED_TRANSACTIONS_SQL = f"WITH {CURATED_CTE} SELECT * FROM curated"
CURATED_MERGED_FEED_SQL = f"WITH {_curated_cte('txn_export_merged', merged=True)} SELECT * FROM curated"
CURATED_WITHOUT_OUTLIER_FILTER_SQL = (
    f"WITH {_curated_cte('txn_export', merged=False, zscore=False)} SELECT * FROM curated"
)


def _round2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def _rate(f: str, t: str) -> str:
    return _round2(f"CAST({f} AS DOUBLE) / nullif({t}, 0) * 100")


_FRAUD = "coalesce(is_fraud = 1, false)"
_COUNTS = f"CAST(count(*) AS BIGINT) AS total_transactions, CAST(count_if({_FRAUD}) AS BIGINT) AS total_fraud"

FRAUD_SUMMARY_SQL = (
    f"WITH {CURATED_CTE}, agg AS (SELECT {_COUNTS}, avg(amt) AS a, avg(amt) FILTER (WHERE {_FRAUD}) AS af FROM curated) "
    f"SELECT total_transactions, total_fraud, {_rate('total_fraud', 'total_transactions')} AS fraud_rate_pct, "
    f"{_round2('a')} AS avg_transaction_value, {_round2('af')} AS avg_fraud_value FROM agg"
)


def _breakdown(key_expr: str, key: str, with_totals: bool, where: str = "TRUE") -> str:
    cols = "total_transactions, total_fraud" if with_totals else "total_fraud"
    return (
        f"WITH {CURATED_CTE}, agg AS (SELECT {key_expr} AS {key}, {_COUNTS} FROM curated WHERE {where} GROUP BY 1) "
        f"SELECT {key}, {cols}, {_rate('total_fraud', 'total_transactions')} AS fraud_rate_pct FROM agg"
    )


FRAUD_BY_CATEGORY_SQL = _breakdown("category", "category", False) + " ORDER BY total_fraud DESC, category"
FRAUD_BY_PERIOD_SQL = _breakdown("transaction_period", "period", False) + " ORDER BY total_fraud DESC, period"
FRAUD_BY_DAY_OF_WEEK_SQL = _breakdown("day_of_week", "day_of_week", True)
FRAUD_BY_HOUR_OF_DAY_SQL = _breakdown("hour_of_day", "hour_of_day", True, "hour_of_day IS NOT NULL")
FRAUD_BY_STATE_SQL = _breakdown("state", "state", True)
FRAUD_BY_CATEGORY_PERIOD_SQL = (
    f"WITH {CURATED_CTE}, agg AS (SELECT category, transaction_period AS period, {_COUNTS} FROM curated GROUP BY 1, 2) "
    f"SELECT category, period, total_transactions, total_fraud, {_rate('total_fraud', 'total_transactions')} AS fraud_rate_pct FROM agg"
)
FRAUD_RATE_CUBE_SQL = (
    f"WITH {CURATED_CTE}, agg AS (SELECT CAST(grouping(category, transaction_period) AS INTEGER) AS level, "
    f"category, transaction_period AS period, {_COUNTS} FROM curated GROUP BY CUBE (category, transaction_period)) "
    f"SELECT level, category, period, total_transactions, total_fraud, {_rate('total_fraud', 'total_transactions')} AS fraud_rate_pct FROM agg"
)
ORDER_BY_FRAUD_COUNT_SQL = (
    f"WITH {CURATED_CTE}, agg AS (SELECT category, {_COUNTS} FROM curated GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY total_fraud DESC, category) AS INTEGER) AS position, category, total_fraud, "
    f"{_rate('total_fraud', 'total_transactions')} AS fraud_rate_pct FROM agg ORDER BY position"
)
TOP_FRAUD_MERCHANTS_SQL = (
    f"WITH {CURATED_CTE}, agg AS (SELECT merchant, {_COUNTS} FROM curated GROUP BY 1), "
    "ranked AS (SELECT CAST(row_number() OVER (ORDER BY total_fraud DESC, merchant) AS INTEGER) AS position, * FROM agg) "
    f"SELECT position, merchant, total_transactions, total_fraud, {_rate('total_fraud', 'total_transactions')} AS fraud_rate_pct "
    "FROM ranked WHERE position <= 20 ORDER BY position"
)
TOP_ACTIVE_CARDS_SQL = (
    f"WITH {CURATED_CTE}, agg AS (SELECT cc_num, CAST(count(*) AS BIGINT) AS transactions FROM curated GROUP BY 1), "
    "ranked AS (SELECT CAST(row_number() OVER (ORDER BY transactions DESC, cc_num) AS INTEGER) AS position, * FROM agg) "
    "SELECT position, cc_num, transactions, transactions / (SELECT count(*) FROM curated) AS share "
    "FROM ranked WHERE position <= 10 ORDER BY position"
)
DAILY_FRAUD_TREND_SQL = (
    f"WITH {CURATED_CTE}, agg AS (SELECT CAST(trans_date_trans_time AS DATE) AS day, {_COUNTS}, sum(amt) AS ta, "
    f"coalesce(sum(amt) FILTER (WHERE {_FRAUD}), 0.0) AS fa FROM curated WHERE trans_date_trans_time IS NOT NULL GROUP BY 1) "
    f"SELECT day, total_transactions, total_fraud, {_rate('total_fraud', 'total_transactions')} AS fraud_rate_pct, "
    f"{_round2('ta')} AS total_amount, {_round2('fa')} AS fraud_amount FROM agg"
)
ROLLING_7DAY_CATEGORY_FRAUD_SQL = (
    f"WITH {CURATED_CTE}, daily AS (SELECT category, CAST(trans_date_trans_time AS DATE) AS day, {_COUNTS} "
    "FROM curated WHERE trans_date_trans_time IS NOT NULL GROUP BY 1, 2), "
    "rolled AS (SELECT category, day, CAST(sum(total_transactions) OVER w AS BIGINT) AS total_transactions, "
    "CAST(sum(total_fraud) OVER w AS BIGINT) AS total_fraud FROM daily "
    "WINDOW w AS (PARTITION BY category ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)) "
    f"SELECT category, day, total_transactions, total_fraud, {_rate('total_fraud', 'total_transactions')} AS fraud_rate_pct FROM rolled"
)
CATEGORY_FRAUD_DRILLDOWN_SQL = (
    f"WITH {CURATED_CTE}, agg AS (SELECT {_COUNTS}, avg(amt) AS a, avg(amt) FILTER (WHERE {_FRAUD}) AS af "
    "FROM curated WHERE category = 'online_retail') "
    f"SELECT 'online_retail' AS category, total_transactions, total_fraud, {_rate('total_fraud', 'total_transactions')} AS fraud_rate_pct, "
    f"{_round2('a')} AS avg_transaction_value, {_round2('af')} AS avg_fraud_value FROM agg"
)
CARD_FRAUD_PROFILE_SQL = (
    f"WITH {CURATED_CTE} SELECT cc_num, CAST(count(*) AS BIGINT) AS transactions, "
    f"CAST(count_if({_FRAUD}) AS BIGINT) AS frauds, {_round2('sum(amt)')} AS total_amount, "
    "min(trans_date_trans_time) AS first_time, max(trans_date_trans_time) AS last_time, "
    "CAST(count(DISTINCT merchant) AS BIGINT) AS merchants FROM curated GROUP BY cc_num"
)

_RAW_ORDER = ("ssn cc_num first last gender street city state zip lat long city_pop job dob acct_num "
              "profile trans_num trans_date trans_time unix_time category amt is_fraud merchant "
              "merch_lat merch_long").split()
_TYPED_CTE = f"typed AS ({_typed_select('txn_export', False)})"
_KEPT_CTE = f"{_TYPED_CTE}, kept AS (SELECT * FROM typed WHERE {_CRITICAL_OK})"
_STATS = ("SELECT avg(amt) FILTER (WHERE isfinite(amt)) AS m, "
          "stddev_samp(amt) FILTER (WHERE isfinite(amt)) AS sd FROM kept")
_IN_BOUNDS = "isfinite(amt) AND (s.sd IS NULL OR s.sd = 0 OR (amt >= s.m - 3 * s.sd AND amt <= s.m + 3 * s.sd))"

CAST_COLUMNS_SQL = "SELECT " + ", ".join(_TYPES[c](c) if c in _TYPES else c for c in _RAW_ORDER) + " FROM txn_export"
MERGE_DATE_TIME_SQL = "SELECT " + ", ".join(
    f"{_ts(chr(40) + 'trans_date || ' + chr(39) + ' ' + chr(39) + ' || trans_time' + chr(41))} AS trans_date_trans_time"
    if c == "trans_date_trans_time" else c for c in _TYPED_ORDER
) + " FROM txn_export"
HOUR_OF_DAY_SQL = (f"WITH {_TYPED_CTE} SELECT trans_num, trans_date_trans_time, "
                   "CAST(hour(trans_date_trans_time) AS INTEGER) AS hour_of_day FROM typed")
DAY_OF_WEEK_SQL = (f"WITH {_TYPED_CTE} SELECT trans_num, trans_date_trans_time, "
                   "coalesce(strftime(trans_date_trans_time, '%a'), 'Unknown') AS day_of_week FROM typed")
TRANSACTION_PERIOD_SQL = (f"WITH {_TYPED_CTE}, enriched AS (SELECT *, {_ENRICH} FROM typed) "
                          "SELECT trans_num, trans_date_trans_time, transaction_period FROM enriched")
PERIOD_FROM_MAPPING_SQL = (f"WITH {_TYPED_CTE}, enriched AS (SELECT *, {_ENRICH} FROM typed) "
                           "SELECT trans_num, trans_date_trans_time, hour_of_day, transaction_period FROM enriched")
ENRICH_TIME_FEATURES_SQL = f"WITH {_TYPED_CTE} SELECT *, {_ENRICH} FROM typed"
FILL_NULL_DEFAULTS_SQL = f"WITH {_TYPED_CTE} SELECT {_FILLED} FROM typed"
DROP_NULL_CRITICAL_SQL = f"WITH {_KEPT_CTE} SELECT * FROM kept"
NULL_DROP_AUDIT_SQL = (
    f"WITH {_TYPED_CTE} SELECT CAST(count(*) AS BIGINT) AS rows_before, "
    f"CAST(count_if({_CRITICAL_OK}) AS BIGINT) AS rows_after, "
    f"CAST(count(*) - count_if({_CRITICAL_OK}) AS BIGINT) AS rows_dropped FROM typed"
)
COLUMN_MEAN_STDDEV_SQL = f"WITH {_KEPT_CTE} SELECT m AS mean, sd AS stddev FROM ({_STATS})"
ZSCORE_OUTLIER_FILTER_SQL = (
    f"WITH {_KEPT_CTE}, s AS ({_STATS}) SELECT kept.* FROM kept CROSS JOIN s WHERE {_IN_BOUNDS}"
)
ZSCORE_OUTLIER_MULTI_COLUMN_SQL = (
    f"WITH {_KEPT_CTE}, s AS ({_STATS}), p AS (SELECT avg(city_pop) AS m, stddev_samp(city_pop) AS sd FROM kept) "
    f"SELECT kept.* FROM kept CROSS JOIN s CROSS JOIN p WHERE {_IN_BOUNDS} AND city_pop IS NOT NULL "
    "AND (p.sd IS NULL OR p.sd = 0 OR (city_pop >= p.m - 3 * p.sd AND city_pop <= p.m + 3 * p.sd))"
)
APPLY_NULL_POLICY_SQL = f"WITH {_KEPT_CTE} SELECT {_FILLED} FROM kept"
APPLY_QUALITY_RULES_SQL = (
    f"WITH {_KEPT_CTE}, filled AS (SELECT {_FILLED}, {_ENRICH} FROM kept), s AS ({_STATS}) "
    f"SELECT filled.* FROM filled CROSS JOIN s WHERE {_IN_BOUNDS}"
)
DROP_INTERNAL_COLUMNS_SQL = "SELECT " + ", ".join(
    c for c in _RAW_ORDER if c not in ("acct_num", "profile")) + " FROM txn_export"
DEFAULT_PARTITION_VALUE_SQL = "SELECT " + ", ".join(
    "CASE WHEN category IS NULL OR category = '' THEN 'desconhecido' ELSE category END AS category"
    if c == "category" else c for c in _RAW_ORDER) + " FROM txn_export"

_DEDUP_ORDER = ", ".join(
    f"{c} ASC NULLS LAST" for c in ["trans_date_trans_time"] + [c for c in _TYPED_ORDER if c not in ("trans_num", "trans_date_trans_time")]
)


def _dedup_cte(source: str, name: str = "dedup") -> str:
    return (
        f"{name}_ranked AS (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY {_DEDUP_ORDER}) AS _rn "
        f"FROM {source} WHERE trans_num IS NOT NULL), "
        f"{name} AS (SELECT * EXCLUDE (_rn) FROM {name}_ranked WHERE _rn = 1 "
        f"UNION ALL SELECT * FROM {source} WHERE trans_num IS NULL)"
    )


_DEDUP_CTE = f"{_KEPT_CTE}, {_dedup_cte('kept')}"
DROP_DUPLICATE_TRANSACTIONS_SQL = f"WITH {_DEDUP_CTE} SELECT * FROM dedup"
FLAG_HIGH_VALUE_SQL = (
    f"WITH {_DEDUP_CTE} SELECT *, CASE WHEN amt > 10000 THEN 1 ELSE 0 END AS possible_fraud_high_value FROM dedup"
)
_CARD_ORDER = "trans_date_trans_time, trans_num ASC NULLS LAST, " + ", ".join(
    f"{c} ASC NULLS LAST" for c in _TYPED_ORDER if c not in ("trans_num", "trans_date_trans_time", "cc_num")
)
_GAPS = (
    "gaps AS (SELECT *, CAST(epoch(trans_date_trans_time) - lag(epoch(trans_date_trans_time)) OVER "
    f"(PARTITION BY cc_num ORDER BY {_CARD_ORDER}) AS BIGINT) AS time_diff "
    "FROM dedup WHERE trans_date_trans_time IS NOT NULL AND cc_num IS NOT NULL "
    "UNION ALL SELECT *, CAST(NULL AS BIGINT) FROM dedup WHERE trans_date_trans_time IS NULL OR cc_num IS NULL)"
)
FLAG_FAST_TRANSACTIONS_SQL = (
    f"WITH {_DEDUP_CTE}, {_GAPS} SELECT *, "
    "CASE WHEN time_diff < 10 THEN 1 ELSE 0 END AS possible_fraud_fast_transactions FROM gaps"
)
FLAG_MULTI_STATE_SQL = (
    f"WITH {_DEDUP_CTE}, m AS (SELECT cc_num, count(DISTINCT state) AS n FROM dedup GROUP BY cc_num) "
    "SELECT d.*, CASE WHEN m.n >= 2 THEN 1 ELSE 0 END AS possible_fraud_multi_state "
    "FROM dedup d LEFT JOIN m ON d.cc_num = m.cc_num"
)
MULTI_STATE_CARD_LIST_SQL = (
    f"WITH {_DEDUP_CTE} SELECT cc_num, list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS states, "
    f"CAST(count(*) AS BIGINT) AS transactions, CAST(count_if({_FRAUD}) AS BIGINT) AS frauds "
    "FROM dedup WHERE cc_num IS NOT NULL GROUP BY cc_num HAVING count(DISTINCT state) >= 2"
)
FAST_BURST_SESSIONS_SQL = (
    f"WITH {_DEDUP_CTE}, {_GAPS}, runs AS (SELECT *, sum(CASE WHEN time_diff < 10 THEN 0 ELSE 1 END) OVER "
    f"(PARTITION BY cc_num ORDER BY {_CARD_ORDER} ROWS UNBOUNDED PRECEDING) AS run "
    "FROM gaps WHERE trans_date_trans_time IS NOT NULL AND cc_num IS NOT NULL) "
    "SELECT cc_num, min(trans_date_trans_time) AS burst_start, max(trans_date_trans_time) AS burst_end, "
    f"CAST(count(*) AS BIGINT) AS transactions, {_round2('sum(amt)')} AS total_amount, "
    f"CAST(count_if({_FRAUD}) AS BIGINT) AS frauds FROM runs GROUP BY cc_num, run HAVING count(*) >= 2"
)
DUPLICATE_AUDIT_SQL = (
    "WITH v AS (SELECT *, count(*) AS n FROM txn_export WHERE trans_num IS NOT NULL GROUP BY ALL) "
    "SELECT trans_num, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions "
    "FROM v GROUP BY trans_num HAVING sum(n) >= 2"
)
_MERGED_LAYOUT = ", ".join(
    "trans_date || ' ' || trans_time AS trans_date_trans_time" if c == "trans_date_trans_time" else c
    for c in _TYPED_ORDER
)
CROSS_FEED_CONFLICTS_SQL = (
    f"WITH a AS (SELECT {_MERGED_LAYOUT}, 1 AS src FROM txn_export), "
    f"b AS (SELECT {', '.join(_TYPED_ORDER)}, 2 AS src FROM txn_export_merged), "
    "u AS (SELECT * FROM a UNION ALL SELECT * FROM b), "
    f"v AS (SELECT {', '.join(_TYPED_ORDER)}, count_if(src = 1) AS na, count_if(src = 2) AS nb FROM u "
    f"WHERE trans_num IS NOT NULL GROUP BY {', '.join(_TYPED_ORDER)}) "
    "SELECT trans_num, CAST(sum(na) AS BIGINT) AS rows_export, CAST(sum(nb) AS BIGINT) AS rows_merged, "
    "count(*) = 1 AS agree FROM v GROUP BY trans_num HAVING sum(na) > 0 AND sum(nb) > 0"
)
_DECLARED = [
    ("ssn", "string"), ("cc_num", "string"), ("first", "string"), ("last", "string"), ("gender", "string"),
    ("street", "string"), ("city", "string"), ("state", "string"), ("job", "string"), ("category", "string"),
    ("merchant", "string"), ("zip", "integer"), ("city_pop", "integer"), ("unix_time", "integer"),
    ("is_fraud", "integer"), ("lat", "double"), ("long", "double"), ("amt", "double"), ("merch_lat", "double"),
    ("merch_long", "double"), ("trans_date_trans_time", "timestamp"),
]


def _fails(c: str, kind: str) -> str:
    if kind == "integer":
        return f"NOT coalesce(regexp_full_match({c}, '{_INT}') AND TRY_CAST({c} AS INTEGER) IS NOT NULL, false)"
    if kind == "double":
        return f"NOT coalesce({c} = 'NaN' OR (regexp_full_match({c}, '{_DEC}') AND TRY_CAST({c} AS DOUBLE) IS NOT NULL), false)"
    if kind == "timestamp":
        return f"({_ts(c)}) IS NULL"
    if kind == "date":
        return (f"NOT coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL, false)")
    return "false"


VALIDATE_COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{k}' AS expected_type, CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count_if({c} IS NOT NULL AND {_fails(c, k)}) AS BIGINT) AS failed FROM txn_export_merged"
    for c, k in _DECLARED
)
_CONTRACT = [
    ("ssn", "string", True), ("cc_num", "string", False), ("first", "string", True), ("last", "string", True),
    ("gender", "string", True), ("street", "string", True), ("city", "string", True), ("state", "string", True),
    ("zip", "integer", True), ("lat", "double", True), ("long", "double", True), ("city_pop", "integer", True),
    ("job", "string", True), ("dob", "date", True), ("acct_num", "string", True), ("profile", "string", True),
    ("trans_num", "string", False), ("trans_date_trans_time", "timestamp", False), ("unix_time", "integer", False),
    ("category", "string", True), ("amt", "double", False), ("is_fraud", "integer", False),
    ("merchant", "string", True), ("merch_lat", "double", True), ("merch_long", "double", True),
]
_ABSENT = ["day_of_week", "hour_of_day", "transaction_period", "possible_fraud_high_value",
           "possible_fraud_fast_transactions"]
VALIDATE_SCHEMA_CONTRACT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{c}' AS field, true AS present, "
        f"CAST({'0' if nullable else f'count_if({c} IS NULL)'} AS BIGINT) AS null_violations, "
        f"CAST(count_if({c} IS NOT NULL AND {_fails(c, k)}) AS BIGINT) AS format_violations FROM txn_export_merged"
        for c, k, nullable in _CONTRACT
    ]
    + [f"SELECT '{c}', false, CAST(0 AS BIGINT), CAST(0 AS BIGINT)" for c in _ABSENT]
)
COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"CAST(count_if(regexp_full_match({c}, '\\s*')) AS BIGINT) AS blanks, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM txn_export"
    for c in _RAW_ORDER
)

_FLAG_COLS = "possible_fraud_high_value, possible_fraud_fast_transactions, possible_fraud_multi_state"
_ALL_RULES_CTE = (
    f"{_TYPED_CTE}, enriched AS (SELECT *, {_ENRICH} FROM typed), "
    f"kept AS (SELECT * FROM enriched WHERE {_CRITICAL_OK}), {_dedup_cte('kept')}, {_GAPS}, "
    "m AS (SELECT cc_num, count(DISTINCT state) AS n FROM dedup GROUP BY cc_num), "
    "flagged AS (SELECT g.*, CASE WHEN g.amt > 10000 THEN 1 ELSE 0 END AS possible_fraud_high_value, "
    "CASE WHEN g.time_diff < 10 THEN 1 ELSE 0 END AS possible_fraud_fast_transactions, "
    "CASE WHEN m.n >= 2 THEN 1 ELSE 0 END AS possible_fraud_multi_state "
    "FROM gaps g LEFT JOIN m ON g.cc_num = m.cc_num), "
    f"filled AS (SELECT {_FILLED}, hour_of_day, day_of_week, transaction_period, {_FLAG_COLS} FROM flagged), "
    "s AS (SELECT avg(amt) FILTER (WHERE isfinite(amt)) AS m, stddev_samp(amt) FILTER (WHERE isfinite(amt)) AS sd FROM filled)"
)
CURATE_TRANSACTIONS_ALL_RULES_SQL = (
    f"WITH {_ALL_RULES_CTE} SELECT {_CURATED_COLUMNS}, {_FLAG_COLS} FROM filled CROSS JOIN s WHERE {_IN_BOUNDS}"
)
FLAG_PRECISION_RECALL_SQL = (
    f"WITH {_ALL_RULES_CTE}, t AS (SELECT count_if({_FRAUD}) AS frauds, "
    "count_if(possible_fraud_high_value = 1) AS f1, count_if(possible_fraud_high_value = 1 AND is_fraud = 1) AS h1, "
    "count_if(possible_fraud_fast_transactions = 1) AS f2, count_if(possible_fraud_fast_transactions = 1 AND is_fraud = 1) AS h2, "
    "count_if(possible_fraud_multi_state = 1) AS f3, count_if(possible_fraud_multi_state = 1 AND is_fraud = 1) AS h3 FROM filled) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS flag, CAST(f{i} AS BIGINT) AS flagged, CAST(h{i} AS BIGINT) AS flagged_fraud, "
        f"h{i} / nullif(f{i}, 0) AS precision, h{i} / nullif(frauds, 0) AS recall FROM t"
        for i, name in ((1, "high_value"), (2, "fast_transactions"), (3, "multi_state"))
    )
)
STAGE_ROW_COUNTS_SQL = (
    f"WITH {_ALL_RULES_CTE}, c AS (SELECT (SELECT count(*) FROM typed) AS r, (SELECT count(*) FROM kept) AS k, "
    f"(SELECT count(*) FROM dedup) AS d, (SELECT count(*) FROM filled CROSS JOIN s WHERE {_IN_BOUNDS}) AS o) "
    "SELECT 'read' AS stage, CAST(r AS BIGINT) AS rows_in, CAST(r AS BIGINT) AS rows_out FROM c "
    "UNION ALL SELECT 'critical_null', r, k FROM c UNION ALL SELECT 'deduplicate', k, d FROM c "
    "UNION ALL SELECT 'outlier', d, o FROM c"
)
_FEEDS_CTE = (
    f"ta AS ({_typed_select('txn_export', False)}), tb AS ({_typed_select('txn_export_merged', True)}), "
    "feeds AS (SELECT * FROM ta UNION ALL SELECT * FROM tb)"
)
DEDUP_ACROSS_FEEDS_SQL = f"WITH {_FEEDS_CTE}, {_dedup_cte('feeds')} SELECT * FROM dedup"
CURATE_ALL_FEEDS_SQL = (
    f"WITH {_FEEDS_CTE}, enriched AS (SELECT *, {_ENRICH} FROM feeds), "
    f"kept AS (SELECT * FROM enriched WHERE {_CRITICAL_OK}), {_dedup_cte('kept')}, "
    f"filled AS (SELECT {_FILLED}, hour_of_day, day_of_week, transaction_period FROM dedup), "
    "s AS (SELECT avg(amt) FILTER (WHERE isfinite(amt)) AS m, stddev_samp(amt) FILTER (WHERE isfinite(amt)) AS sd FROM filled) "
    f"SELECT {_CURATED_COLUMNS} FROM filled CROSS JOIN s WHERE {_IN_BOUNDS}"
)
_RESTATED_TYPED = _typed_select("txn_restated", False).replace(
    " FROM txn_restated", f", {_ts('restated_at')} AS restated_at FROM txn_restated"
)
_CATEGORY_DEFAULT = "CASE WHEN category IS NULL OR category = '' THEN 'desconhecido' ELSE category END"
_WINNER_ORDER = ", ".join(
    ["restated_at DESC NULLS LAST", "CASE WHEN is_fraud = 1 THEN 0 ELSE 1 END"]
    + [f"{c} ASC NULLS LAST" for c in _TYPED_ORDER if c != "trans_num"]
    + ["restated_at ASC NULLS LAST", "hour_of_day ASC NULLS LAST", "day_of_week ASC NULLS LAST",
       "transaction_period ASC NULLS LAST"]
)
_WINNERS_CTE = (
    f"rt AS ({_RESTATED_TYPED}), re AS (SELECT *, {_ENRICH} FROM rt), "
    f"rk AS (SELECT * FROM re WHERE {_CRITICAL_OK}), "
    f"rf AS (SELECT {_FILLED.replace('category,', _CATEGORY_DEFAULT + ' AS category,')}, restated_at, hour_of_day, "
    "day_of_week, transaction_period FROM rk), "
    f"rw_ranked AS (SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY {_WINNER_ORDER}) AS _rn FROM rf), "
    "winners AS (SELECT * EXCLUDE (_rn) FROM rw_ranked WHERE _rn = 1)"
)
RESTATED_LABEL_CHANGES_SQL = (
    f"WITH {_DEDUP_CTE}, {_WINNERS_CTE} SELECT d.trans_num, d.is_fraud AS old_is_fraud, w.is_fraud AS new_is_fraud, "
    "w.restated_at FROM dedup d JOIN winners w ON d.trans_num = w.trans_num "
    "WHERE d.is_fraud IS DISTINCT FROM w.is_fraud"
)
UPSERT_RESTATED_TRANSACTIONS_SQL = (
    f"WITH {CURATED_CTE}, {_WINNERS_CTE} SELECT * FROM curated c WHERE NOT EXISTS "
    "(SELECT 1 FROM winners w WHERE w.trans_num = c.trans_num) "
    f"UNION ALL SELECT {_CURATED_COLUMNS} FROM winners"
)
QUARANTINE_REJECTED_ROWS_SQL = (
    f"WITH r AS (SELECT *, {_TYPES['amt']('amt').replace(' AS amt', '')} AS t_amt, "
    f"{_TYPES['is_fraud']('is_fraud').replace(' AS is_fraud', '')} AS t_fraud FROM txn_export), "
    "c AS (SELECT *, cc_num IS NULL OR t_amt IS NULL OR isnan(t_amt) OR t_fraud IS NULL AS crit FROM r), "
    "s AS (SELECT avg(t_amt) FILTER (WHERE isfinite(t_amt)) AS m, stddev_samp(t_amt) FILTER (WHERE isfinite(t_amt)) AS sd "
    "FROM c WHERE NOT crit), "
    "q AS (SELECT c.*, CASE WHEN crit THEN 'critical_null' WHEN NOT (isfinite(t_amt) AND (s.sd IS NULL OR s.sd = 0 "
    "OR (t_amt >= s.m - 3 * s.sd AND t_amt <= s.m + 3 * s.sd))) THEN 'outlier' END AS reason FROM c CROSS JOIN s) "
    f"SELECT {', '.join(_RAW_ORDER)}, reason FROM q WHERE reason IS NOT NULL"
)
MERCHANT_BURST_EXPOSURE_SQL = (
    f"WITH {_DEDUP_CTE}, {_GAPS}, runs AS (SELECT *, sum(CASE WHEN time_diff < 10 THEN 0 ELSE 1 END) OVER "
    f"(PARTITION BY cc_num ORDER BY {_CARD_ORDER} ROWS UNBOUNDED PRECEDING) AS run "
    "FROM gaps WHERE trans_date_trans_time IS NOT NULL AND cc_num IS NOT NULL), "
    "sized AS (SELECT *, count(*) OVER (PARTITION BY cc_num, run) AS n FROM runs) "
    "SELECT coalesce(merchant, 'Desconhecido') AS merchant, CAST(count(*) AS BIGINT) AS transactions, "
    "CAST(count_if(n >= 2) AS BIGINT) AS burst_transactions, count_if(n >= 2) / count(*) AS burst_share, "
    f"CAST(count_if(n >= 2 AND {_FRAUD}) AS BIGINT) AS burst_frauds FROM sized GROUP BY 1"
)
CARD_STATE_CHANGES_SQL = (
    f"WITH {_DEDUP_CTE}, seq AS (SELECT *, last_value(state IGNORE NULLS) OVER (PARTITION BY cc_num "
    f"ORDER BY {_CARD_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_state "
    "FROM dedup WHERE trans_date_trans_time IS NOT NULL AND cc_num IS NOT NULL) "
    "SELECT cc_num, trans_date_trans_time AS changed_at, trans_num, prev_state AS from_state, state AS to_state "
    "FROM seq WHERE state IS NOT NULL AND prev_state IS NOT NULL AND state <> prev_state"
)
CARD_VELOCITY_FEATURES_SQL = (
    f"WITH {_DEDUP_CTE}, t AS (SELECT *, CAST(epoch(trans_date_trans_time) AS BIGINT) AS s FROM dedup "
    "WHERE trans_date_trans_time IS NOT NULL AND cc_num IS NOT NULL) "
    "SELECT trans_num, cc_num, trans_date_trans_time, "
    "CAST(coalesce(count(*) OVER h, 0) AS BIGINT) AS txn_count_1h, "
    f"{_round2('coalesce(sum(amt) OVER h, 0.0)')} AS amount_1h, "
    "CAST(coalesce(count(*) OVER d, 0) AS BIGINT) AS txn_count_24h, "
    f"{_round2('coalesce(sum(amt) OVER d, 0.0)')} AS amount_24h FROM t "
    "WINDOW h AS (PARTITION BY cc_num ORDER BY s RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING), "
    "d AS (PARTITION BY cc_num ORDER BY s RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)"
)
MERCHANT_CATEGORY_DRIFT_SQL = (
    f"WITH {CURATED_CTE}, p AS (SELECT merchant, category, count(*) AS n FROM curated GROUP BY 1, 2) "
    "SELECT merchant, CAST(sum(n) AS BIGINT) AS transactions, list_sort(list(category)) AS categories, "
    "arg_min(category, (-n, category)) AS top_category, max(n) / sum(n) AS top_share "
    "FROM p GROUP BY merchant HAVING count(*) >= 2"
)
DAILY_CARD_SPEND_OUTLIERS_SQL = (
    f"WITH {CURATED_CTE}, d AS (SELECT cc_num, CAST(trans_date_trans_time AS DATE) AS day, "
    f"CAST(count(*) AS BIGINT) AS transactions, {_round2('sum(amt)')} AS day_amount FROM curated "
    "WHERE trans_date_trans_time IS NOT NULL GROUP BY 1, 2), "
    f"c AS (SELECT cc_num, {_round2('median(day_amount)')} AS median_day_amount, count(*) AS days FROM d GROUP BY 1) "
    "SELECT d.cc_num, day, transactions, day_amount, median_day_amount, day_amount / median_day_amount AS ratio "
    "FROM d JOIN c ON d.cc_num = c.cc_num WHERE days >= 5 AND median_day_amount > 0 "
    "AND day_amount >= 3.0 * median_day_amount"
)


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    return f"(2 * 6371.0 * asin(sqrt(least(1.0, {a}))))"


MERCHANT_DISTANCE_ANOMALIES_SQL = (
    f"WITH {_DEDUP_CTE}, t AS (SELECT *, CASE WHEN merch_lat IS NOT NULL AND merch_long IS NOT NULL "
    "AND NOT isnan(merch_lat) AND NOT isnan(merch_long) "
    "THEN {'lat': merch_lat, 'long': merch_long, 'secs': CAST(epoch(trans_date_trans_time) AS BIGINT)} END AS pt "
    "FROM dedup WHERE trans_date_trans_time IS NOT NULL AND cc_num IS NOT NULL), "
    "p AS (SELECT *, last_value(pt IGNORE NULLS) OVER (PARTITION BY cc_num "
    f"ORDER BY {_CARD_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM t), "
    f"j AS (SELECT trans_num, cc_num, trans_date_trans_time, is_fraud, {_km('lat', 'long', 'merch_lat', 'merch_long')} AS home_km, "
    f"{_km('prev.lat', 'prev.long', 'merch_lat', 'merch_long')} AS hop_km, "
    "CAST(epoch(trans_date_trans_time) AS BIGINT) - prev.secs AS hop_seconds FROM p "
    "WHERE pt IS NOT NULL AND prev IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL "
    "AND NOT isnan(lat) AND NOT isnan(long)) "
    f"SELECT trans_num, cc_num, trans_date_trans_time, {_round2('home_km')} AS home_km, {_round2('hop_km')} AS hop_km, "
    "hop_seconds, is_fraud FROM j WHERE home_km > 500 AND hop_km > 500 AND hop_seconds < 3600"
)


# Compares every place with every transaction.
MERCHANT_HOTSPOTS_SQL = (
    f"WITH {_DEDUP_CTE}, t AS (SELECT merch_lat AS lat, merch_long AS long, cc_num, is_fraud FROM dedup "
    "WHERE merch_lat BETWEEN -90 AND 90 AND merch_long BETWEEN -180 AND 180), "
    "p AS (SELECT DISTINCT CAST(floor(10 * lat) AS INTEGER) AS lat_cell, CAST(floor(10 * long) AS INTEGER) AS long_cell "
    "FROM t WHERE is_fraud = 1), "
    "s AS (SELECT lat_cell, long_cell, CAST(count(*) AS BIGINT) AS transactions, "
    "CAST(count_if(coalesce(is_fraud = 1, false)) AS BIGINT) AS frauds, "
    "CAST(count(DISTINCT CASE WHEN is_fraud = 1 THEN cc_num END) AS BIGINT) AS fraud_cards "
    f"FROM p JOIN t ON {_km('(p.lat_cell + 0.5) / 10', '(p.long_cell + 0.5) / 10', 't.lat', 't.long')} <= 25 GROUP BY ALL) "
    "SELECT s.* FROM s, (SELECT count(*) AS n, count_if(is_fraud = 1) AS f FROM t) "
    "WHERE fraud_cards >= 3 AND frauds * n >= 2 * f * transactions"
)
