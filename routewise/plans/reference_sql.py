"""Reference SQL for DuckDB, stating independently what the main jobs return.

Each constant is a complete DuckDB query over the landing tables registered as
views under their table names (``source_files``, ``route_perf``,
``stage_delay``, ``action_plan``, ``all_routes``, ``sheet_cells``). The tests
run them next to the Spark jobs and compare the results row for row. They share
one prefix of common table expressions: the file manifest, workbook fields,
combined records and typed records.
"""

from __future__ import annotations

from routewise.functions.text import WHITESPACE
from routewise.schema import MISSING_TOKENS, METRIC_LABELS, PLAN_LABELS

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
_WS_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
_LABEL_ROWS = ",\n    ".join(
    [f"(false, '{k}', '{v}')" for k, v in METRIC_LABELS.items()]
    + [f"(true, '{k}', '{v}')" for k, v in PLAN_LABELS.items()]
)


def _strip(x: str) -> str:
    return f"trim({x}, {_WS_SQL})"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {_strip(x)} = '' OR {_strip(x)} IN ({_TOKENS}))"


def _long(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '^[+-]?[0-9]+(\\.0*)?$') "
        f"THEN TRY_CAST(regexp_extract({s}, '^[+-]?[0-9]+') AS BIGINT) END)"
    )


def _double(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _date(x: str) -> str:
    s = _strip(x)

    def ymd(pattern: str, y: int, m: int, d: int) -> str:
        return (
            f"WHEN regexp_full_match({s}, '{pattern}') THEN TRY_CAST("
            f"regexp_extract({s}, '{pattern}', {y}) || '-' || lpad(regexp_extract({s}, '{pattern}', {m}), 2, '0')"
            f" || '-' || lpad(regexp_extract({s}, '{pattern}', {d}), 2, '0') AS DATE)"
        )

    t = "([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"
    return (
        "(CASE "
        + ymd("^([0-9]{4})-([0-9]{2})-([0-9]{2})$", 1, 2, 3) + " "
        + ymd("^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", 1, 2, 3) + " "
        + ymd(f"^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}}) {t}$", 1, 2, 3) + " "
        + ymd("^([0-9]{4})([0-9]{2})([0-9]{2})$", 1, 2, 3) + " "
        + ymd("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 1, 2)
        + " END)"
    )


def _typed(x: str, kind: str) -> str:
    """The typed value: null when missing; null (a failure) when it does not parse."""
    parse = {"date": _date, "double": _double, "long": _long}[kind](x)
    return f"(CASE WHEN {_missing(x)} THEN NULL ELSE {parse} END)"


def _fails(x: str, kind: str) -> str:
    parse = {"date": _date, "double": _double, "long": _long}[kind](x)
    return f"(NOT {_missing(x)} AND {parse} IS NULL)"


def _text(x: str) -> str:
    return f"(CASE WHEN {_missing(x)} THEN NULL ELSE {x} END)"


def _points(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN ' nan%' WHEN {x} = 'infinity'::DOUBLE THEN ' inf%' "
        f"WHEN {x} = '-infinity'::DOUBLE THEN '-inf%' ELSE printf('% .2f', {x}) || '%' END)"
    )


def _share(n: str, t: str) -> str:
    return (
        f"(CASE WHEN {n} IS NULL THEN NULL WHEN {t} <> 0 THEN {n}::DOUBLE / {t}::DOUBLE "
        f"WHEN {n} > 0 THEN 'infinity'::DOUBLE WHEN {n} < 0 THEN '-infinity'::DOUBLE ELSE 'nan'::DOUBLE END)"
    )


_STAGES = ("routing", "handover", "outbound", "linehaul", "inbound", "delivery")
_QTY = [f"{s}_qty" for s in _STAGES]
_TOTAL = " + ".join(f"coalesce({q}, 0)" for q in _QTY)
_PERF_TYPES = {
    "report_date": "date", "origin_city": "text", "dest_city": "text", "route": "text", "standard": "text",
    "attainment_pct": "double", "gap_pct": "double", "impact_qty": "long",
}
_DELAY_TYPES = {"report_date": "date", "route": "text", "top3_stages": "text", "unmet_qty": "long",
                **{q: "long" for q in _QTY}}


def _typed_select(types: dict[str, str]) -> str:
    cols = []
    for c, k in types.items():
        cols.append(f"{_text(c)} AS {c}" if k == "text" else f"{_typed(c, k)} AS {c}")
    fails = " OR ".join(_fails(c, k) for c, k in types.items() if k != "text")
    return ", ".join(cols) + f", ({fails}) AS failed"


def _pivot(fields: tuple[str, ...]) -> str:
    return ", ".join(f"max(CASE WHEN field = '{f}' THEN value END) AS {f}" for f in fields)


_PERF_FIELDS = tuple(_PERF_TYPES)
_DELAY_FIELDS = tuple(_DELAY_TYPES)

PREFIX = f"""
WITH files AS (
  SELECT file_id, drop_name, folder, file_name, file_ext, modified_at,
         file_ext IN ('.csv', '.xlsx') AND NOT starts_with(file_name, '~$') AS readable,
         contains(file_name, '城市线路') AS is_perf, contains(file_name, '延误量') AS is_delay,
         contains(file_name, '省区') AS is_plan, contains(file_name, '全量线路') AS is_snapshot,
         CASE WHEN length(file_name) < 15 THEN 'daily' ELSE 'period' END AS horizon
  FROM source_files
), plan_rank AS (
  SELECT file_id, row_number() OVER (PARTITION BY drop_name ORDER BY file_name DESC, modified_at DESC, file_id DESC) AS rk
  FROM files WHERE readable AND is_plan
), snap_rank AS (
  SELECT file_id, row_number() OVER (PARTITION BY drop_name ORDER BY file_name DESC, modified_at DESC, file_id DESC) AS rk
  FROM files WHERE readable AND is_snapshot
), manifest AS (
  SELECT f.*, coalesce(p.rk = 1, false) AS is_latest_plan, coalesce(s.rk = 1, false) AS is_latest_snapshot
  FROM files f LEFT JOIN plan_rank p USING (file_id) LEFT JOIN snap_rank s USING (file_id)
), labels(is_plan, label, field) AS (
  VALUES
    {_LABEL_ROWS}
), books AS (
  SELECT file_id, is_plan, CASE WHEN is_plan THEN 2 ELSE 1 END AS header_row
  FROM manifest WHERE readable AND file_ext = '.xlsx'
), cells AS (
  SELECT u.file_id, u.sheet_name, u.row_no, b.is_plan, b.header_row,
         u.c.col AS col, u.c.value AS value
  FROM (SELECT file_id, sheet_name, row_no, unnest(cells) AS c FROM sheet_cells WHERE sheet_active) u
  JOIN books b USING (file_id)
), headers AS (
  SELECT c.file_id, c.sheet_name, l.field, arg_min(c.col, length(c.col) * 1000 + ascii(c.col)) AS col
  FROM cells c JOIN labels l ON l.is_plan = c.is_plan AND l.label = {_strip('c.value')}
  WHERE c.row_no = c.header_row
  GROUP BY c.file_id, c.sheet_name, l.field
), wb_fields AS (
  SELECT c.file_id, c.row_no AS src_row, h.field, c.value
  FROM cells c JOIN headers h USING (file_id, sheet_name, col)
  WHERE c.row_no > c.header_row
), perf_files AS (
  SELECT * FROM manifest WHERE readable AND is_perf
), delay_files AS (
  SELECT * FROM manifest WHERE readable AND is_delay
), perf_records AS (
  SELECT r.file_id, r.src_row, f.drop_name, f.horizon, f.file_name, f.modified_at, {", ".join("r." + c for c in _PERF_FIELDS)}
  FROM (
    SELECT file_id, src_row, {", ".join(_PERF_FIELDS)} FROM route_perf
    UNION ALL
    SELECT file_id, src_row, {_pivot(_PERF_FIELDS)}
    FROM wb_fields WHERE file_id IN (SELECT file_id FROM perf_files WHERE file_ext = '.xlsx')
    GROUP BY file_id, src_row
  ) r JOIN perf_files f USING (file_id)
), delay_records AS (
  SELECT r.file_id, r.src_row, f.drop_name, f.horizon, f.file_name, f.modified_at, {", ".join("r." + c for c in _DELAY_FIELDS)}
  FROM (
    SELECT file_id, src_row, {", ".join(_DELAY_FIELDS)} FROM stage_delay
    UNION ALL
    SELECT file_id, src_row, {_pivot(_DELAY_FIELDS)}
    FROM wb_fields WHERE file_id IN (SELECT file_id FROM delay_files WHERE file_ext = '.xlsx')
    GROUP BY file_id, src_row
  ) r JOIN delay_files f USING (file_id)
), perf_all AS (
  SELECT file_id, src_row, drop_name, horizon, file_name, modified_at, {_typed_select(_PERF_TYPES)}
  FROM perf_records
), delay_all AS (
  SELECT file_id, src_row, drop_name, horizon, file_name, modified_at, {_typed_select(_DELAY_TYPES)}
  FROM delay_records
), perf AS (
  SELECT * FROM perf_all WHERE NOT failed
), delay AS (
  SELECT *, {_TOTAL} AS total_qty FROM delay_all WHERE NOT failed
), common AS (
  SELECT DISTINCT drop_name, report_date FROM perf WHERE horizon = 'period' AND report_date IS NOT NULL
  INTERSECT
  SELECT DISTINCT drop_name, report_date FROM delay WHERE horizon = 'period' AND report_date IS NOT NULL
), pairs AS (
  SELECT p.drop_name, p.horizon, p.report_date, p.origin_city, p.dest_city, p.route, d.top3_stages, p.standard,
         p.attainment_pct, p.gap_pct, p.impact_qty, d.unmet_qty, {", ".join("d." + q for q in _QTY)},
         coalesce(d.total_qty, 0) AS total_qty,
         p.file_id, p.src_row, p.file_name, d.file_id AS delay_file_id, d.src_row AS delay_src_row,
         d.file_name AS delay_file_name
  FROM perf p LEFT JOIN delay d
    ON p.drop_name = d.drop_name AND p.horizon = d.horizon
   AND p.report_date IS NOT DISTINCT FROM d.report_date AND p.route IS NOT DISTINCT FROM d.route
)
"""

_REPORT_SELECT = (
    "drop_name, report_date, origin_city, dest_city, route, top3_stages, standard, "
    f"{_points('attainment_pct')} AS attainment_pct, {_points('gap_pct')} AS gap_pct, impact_qty, unmet_qty, "
    + ", ".join(f"{s}_qty, {_points(_share(s + '_qty', 'total_qty') + ' * 100')} AS {s}_share" for s in _STAGES)
)

LANDING_FILE_MANIFEST = PREFIX + """
SELECT file_id, drop_name, folder, file_name, readable, is_perf, is_delay, is_plan, is_snapshot, horizon,
       is_latest_plan, is_latest_snapshot
FROM manifest
"""

ASSIGN_FILE_ROLES = PREFIX + """
SELECT file_id, role, drop_name, horizon FROM (
  SELECT file_id, 'perf' AS role, drop_name, horizon FROM manifest WHERE readable AND is_perf
  UNION ALL SELECT file_id, 'delay', drop_name, horizon FROM manifest WHERE readable AND is_delay
  UNION ALL SELECT file_id, 'plan', drop_name, horizon FROM manifest WHERE readable AND is_plan
  UNION ALL SELECT file_id, 'snapshot', drop_name, horizon FROM manifest WHERE readable AND is_snapshot
)
"""

LATEST_PLAN_AND_SNAPSHOT = PREFIX + """
SELECT drop_name, 'plan' AS role, file_id, file_name FROM manifest WHERE is_latest_plan
UNION ALL
SELECT drop_name, 'snapshot' AS role, file_id, file_name FROM manifest WHERE is_latest_snapshot
"""

SCAN_FOLDER_FILES = """
SELECT drop_name, folder, file_id, file_name, file_ext FROM source_files WHERE file_ext IN ('.csv', '.xlsx')
"""

WORKBOOK_ROW_INGEST = PREFIX + """
SELECT file_id, src_row, field, value FROM wb_fields
"""

UNIONED_PERF_FILES = PREFIX + f"""
SELECT file_id, src_row, {", ".join(_PERF_FIELDS)} FROM perf_records
"""

PERF_ROWS_TYPED = PREFIX + """
SELECT drop_name, file_id, src_row, horizon, report_date, origin_city, dest_city, route, standard,
       attainment_pct, gap_pct, impact_qty
FROM perf
"""

DELAY_ROWS_TYPED = PREFIX + f"""
SELECT drop_name, file_id, src_row, horizon, report_date, route, top3_stages, unmet_qty, {", ".join(_QTY)}
FROM delay
"""

SNAPSHOT_ROWS_TYPED = PREFIX + f"""
SELECT f.drop_name, a.file_id, a.src_row, {_text('a.route')} AS route, {_typed('a.gap_raw', 'double')} AS gap_raw
FROM all_routes a JOIN manifest f USING (file_id)
WHERE NOT {_fails('a.gap_raw', 'double')}
"""

STAGE_SHARES = PREFIX + f"""
SELECT file_id, src_row, total_qty, {", ".join(f"{_share(q, 'total_qty')} AS {s}_share" for s, q in zip(_STAGES, _QTY))}
FROM delay
"""

DAILY_ROUTE_REPORT = PREFIX + f"""
SELECT {_REPORT_SELECT} FROM pairs WHERE horizon = 'daily'
"""

PERIOD_ROUTE_REPORT = PREFIX + f"""
SELECT {_REPORT_SELECT} FROM pairs
WHERE horizon = 'period'
  AND EXISTS (SELECT 1 FROM common c WHERE c.drop_name = pairs.drop_name AND c.report_date = pairs.report_date)
ORDER BY drop_name, report_date, route NULLS LAST, file_name, src_row, delay_file_name, delay_src_row
"""

COMMON_REPORT_DATES = PREFIX + """
SELECT c.drop_name, c.report_date, p.n AS perf_rows, d.n AS delay_rows
FROM common c
JOIN (SELECT drop_name, report_date, count(*) AS n FROM perf WHERE horizon = 'period' GROUP BY ALL) p USING (drop_name, report_date)
JOIN (SELECT drop_name, report_date, count(*) AS n FROM delay WHERE horizon = 'period' GROUP BY ALL) d USING (drop_name, report_date)
"""

ROUTE_FAILURE_DAYS = PREFIX + """
SELECT drop_name, route, count(DISTINCT report_date) AS failing_days, min(report_date) AS first_date,
       max(report_date) AS last_date, count(*) AS records
FROM perf WHERE horizon = 'period' AND report_date IS NOT NULL AND route IS NOT NULL
GROUP BY drop_name, route
"""

STAGE_DELAY_TOTALS_BY_DATE = PREFIX + f"""
SELECT drop_name, report_date, count(*) AS records,
       {", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in ["unmet_qty", *_QTY])}
FROM delay WHERE horizon = 'period' AND report_date IS NOT NULL
GROUP BY drop_name, report_date
"""

UNMET_STAGE_SUM_CHECK = PREFIX + """
SELECT file_id, src_row, unmet_qty, total_qty, unmet_qty - total_qty AS diff
FROM delay WHERE unmet_qty IS NOT NULL AND unmet_qty <> total_qty
"""

ROUTE_DELAY_JOIN = PREFIX + """
SELECT file_id, src_row, delay_file_id, delay_src_row FROM pairs
"""

_PLAN_FIELDS = tuple(PLAN_LABELS.values())

PLAN_FILL_DOWN = PREFIX + f"""
, plan_files AS (
  SELECT * FROM manifest WHERE is_latest_plan
), wb_plan_rows AS (
  SELECT b.file_id, unnest(range(b.header_row + 1, m.max_row + 1)) AS src_row
  FROM books b JOIN (SELECT file_id, max(row_no) AS max_row FROM sheet_cells WHERE sheet_active GROUP BY file_id) m USING (file_id)
  WHERE b.is_plan AND b.file_id IN (SELECT file_id FROM headers)
), plan_records AS (
  SELECT file_id, src_row, {", ".join(_PLAN_FIELDS)} FROM action_plan
  UNION ALL
  SELECT r.file_id, r.src_row, {", ".join("v." + f for f in _PLAN_FIELDS)}
  FROM wb_plan_rows r LEFT JOIN (
    SELECT file_id, src_row, {_pivot(_PLAN_FIELDS)} FROM wb_fields GROUP BY file_id, src_row
  ) v USING (file_id, src_row)
), filled AS (
  SELECT f.drop_name, r.src_row,
         {", ".join(f"last_value({_text('r.' + c)} IGNORE NULLS) OVER w AS {c}" for c in _PLAN_FIELDS)}
  FROM plan_records r JOIN plan_files f USING (file_id)
  WINDOW w AS (PARTITION BY r.file_id ORDER BY r.src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT drop_name, src_row, province, report_date,
       (CASE WHEN {_missing('report_date')} THEN NULL ELSE {_date('report_date')} END) AS plan_date,
       route, reported_gap, reported_unmet_qty, reported_delay_qty, reported_delay_share, core_stage, site, measure,
       department, owner, due_date
FROM filled
"""

_KEYWORDS = (("outbound", "出港"), ("inbound", "进港"), ("delivery", "派签"), ("handover", "交件"),
             ("linehaul", "运输"), ("routing", "路由"))
_STAGE_CASE = "(CASE " + " ".join(
    f"WHEN contains(core_stage, '{k}') THEN '{s}'" for s, k in _KEYWORDS
) + " END)"


def _pick(prefix: str, suffix: str) -> str:
    return "(CASE stage " + " ".join(f"WHEN '{s}' THEN {prefix}{s}_{suffix}" for s in _STAGES) + " END)"


_FIRSTS = ", ".join(
    f"arg_min({s}_qty, ord) FILTER (WHERE {s}_qty IS NOT NULL) AS {s}_qty, "
    f"arg_min({_points(_share(s + '_qty', 'total_qty') + ' * 100')}, ord) AS {s}_share"
    for s in _STAGES
)

PROVINCE_REVIEW = PLAN_FILL_DOWN.rsplit("SELECT drop_name, src_row, province, report_date,", 1)[0] + f"""
, plan AS (
  SELECT drop_name, src_row, province, plan_date, route, reported_gap, reported_unmet_qty, reported_delay_qty,
         reported_delay_share, core_stage, site, measure, department, owner, due_date,
         {_STAGE_CASE} AS stage, {_double('reported_gap')} AS gap_value
  FROM (SELECT *, (CASE WHEN {_missing('report_date')} THEN NULL ELSE {_date('report_date')} END) AS plan_date FROM filled)
  WHERE reported_gap IS NULL OR {_double('reported_gap')} IS NOT NULL
), period AS (
  SELECT * FROM pairs
  WHERE horizon = 'period'
    AND EXISTS (SELECT 1 FROM common c WHERE c.drop_name = pairs.drop_name AND c.report_date = pairs.report_date)
), daily AS (
  SELECT * FROM pairs WHERE horizon = 'daily'
), period_first AS (
  SELECT drop_name, report_date, route, {_FIRSTS}
  FROM (SELECT *, (file_name, src_row, delay_file_name, delay_src_row) AS ord FROM period)
  WHERE report_date IS NOT NULL AND route IS NOT NULL
  GROUP BY drop_name, report_date, route
), daily_first AS (
  SELECT drop_name, route, {_FIRSTS}
  FROM (SELECT *, (file_name, src_row, delay_file_name, delay_src_row) AS ord FROM daily)
  WHERE route IS NOT NULL
  GROUP BY drop_name, route
), snap AS (
  SELECT f.drop_name, {_text('a.route')} AS route, {_typed('a.gap_raw', 'double')} / 10000.0 AS full_gap_value
  FROM all_routes a JOIN manifest f USING (file_id)
  WHERE f.is_latest_snapshot AND NOT {_fails('a.gap_raw', 'double')}
), verified AS (
  SELECT p.*, {_points('v.gap_pct')} AS verified_gap, v.gap_pct IS NOT NULL OR v.drop_name IS NOT NULL AS v_hit,
         v.unmet_qty AS verified_unmet_qty
  FROM plan p LEFT JOIN period v
    ON p.drop_name = v.drop_name AND p.plan_date IS NOT DISTINCT FROM v.report_date
   AND p.route IS NOT DISTINCT FROM v.route
), vstage AS (
  SELECT p.*, {_pick('f.', 'qty')} AS verified_delay_qty, {_pick('f.', 'share')} AS verified_delay_share
  FROM verified p LEFT JOIN period_first f
    ON p.stage IS NOT NULL AND p.plan_date IS NOT NULL AND p.route IS NOT NULL
   AND p.drop_name = f.drop_name AND p.plan_date = f.report_date AND p.route = f.route
), reviewed AS (
  SELECT p.*, CASE WHEN d.drop_name IS NULL THEN '消除' ELSE coalesce(d.route, '消除') END AS review_status,
         CASE WHEN d.drop_name IS NULL THEN NULL ELSE {_points('d.gap_pct')} END AS review_gap,
         d.unmet_qty AS review_unmet_qty
  FROM vstage p LEFT JOIN daily d ON p.drop_name = d.drop_name AND p.route IS NOT DISTINCT FROM d.route
), rstage AS (
  SELECT p.*, {_pick('f.', 'qty')} AS review_delay_qty, {_pick('f.', 'share')} AS review_delay_share
  FROM reviewed p LEFT JOIN daily_first f
    ON p.stage IS NOT NULL AND p.plan_date IS NOT NULL AND p.route IS NOT NULL
   AND p.drop_name = f.drop_name AND p.route = f.route
), full_rows AS (
  SELECT p.*, s.full_gap_value
  FROM rstage p LEFT JOIN snap s ON p.drop_name = s.drop_name AND p.route IS NOT DISTINCT FROM s.route
)
SELECT drop_name, src_row, province, plan_date AS report_date, route,
       {_points('gap_value * 100')} AS reported_gap,
       CASE WHEN v_hit THEN verified_gap END AS verified_gap, reported_unmet_qty, verified_unmet_qty,
       reported_delay_qty, verified_delay_qty, reported_delay_share, verified_delay_share, core_stage, site, measure,
       department, owner, due_date, review_status, {_points('full_gap_value * 100')} AS full_gap,
       {_points("(full_gap_value - (CASE WHEN regexp_matches(coalesce(CASE WHEN v_hit THEN verified_gap END, ''), '[0-9]') THEN TRY_CAST(trim(left(verified_gap, length(verified_gap) - 1)) AS DOUBLE) / 100 ELSE 0 END)) * 100")} AS gap_change,
       review_gap, review_unmet_qty, review_delay_qty, review_delay_share
FROM full_rows
"""


def _form(x: str) -> str:
    s = _strip(x)
    t = "([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"
    shapes = (
        ("iso", "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        ("slash", "^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"),
        ("slash_time", f"^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}} {t}$"),
        ("compact", "^[0-9]{8}$"),
        ("us", "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    )
    whens = " ".join(f"WHEN regexp_full_match({s}, '{p}') AND {_date(x)} IS NOT NULL THEN '{n}'" for n, p in shapes)
    return f"(CASE WHEN {_missing(x)} THEN 'missing' {whens} ELSE 'bad' END)"


_PLAN_CTES = PLAN_FILL_DOWN.rsplit("SELECT drop_name, src_row, province, report_date,", 1)[0]
_PERF_VALUE_COLS = ("origin_city", "dest_city", "standard", "attainment_pct", "gap_pct", "impact_qty")
_DELAY_VALUE_COLS = ("top3_stages", "unmet_qty", *_QTY)

QUARANTINED_VALUES = PREFIX + " SELECT input, \"column\", raw, count(*) AS records FROM (" + " UNION ALL ".join(
    [f"SELECT 'perf' AS input, '{c}' AS \"column\", {c} AS raw FROM perf_records WHERE {_fails(c, k)}"
     for c, k in _PERF_TYPES.items() if k != "text"]
    + [f"SELECT 'delay', '{c}', {c} FROM delay_records WHERE {_fails(c, k)}" for c, k in _DELAY_TYPES.items() if k != "text"]
    + [f"SELECT 'snapshot', 'gap_raw', gap_raw FROM all_routes WHERE {_fails('gap_raw', 'double')}"]
) + ") GROUP BY ALL"

_DATE_TEXTS = """
  SELECT file_id, report_date FROM perf_records
  UNION ALL SELECT file_id, report_date FROM delay_records
  UNION ALL SELECT r.file_id, r.report_date FROM plan_records r JOIN manifest m USING (file_id) WHERE m.readable AND m.is_plan
"""

PARSE_REPORT_DATES = _PLAN_CTES + f"""
SELECT raw, (CASE WHEN {_missing('raw')} THEN NULL ELSE {_date('raw')} END) AS parsed, {_missing('raw')} AS missing,
       ({_missing('raw')} OR {_date('raw')} IS NOT NULL) AS strict_ok
FROM (SELECT DISTINCT report_date AS raw FROM ({_DATE_TEXTS}) WHERE report_date IS NOT NULL)
"""

DATE_FORMAT_PROFILE = _PLAN_CTES + f"""
SELECT file_id, {_form('report_date')} AS form, count(*) AS records FROM ({_DATE_TEXTS}) GROUP BY ALL
"""

DUPLICATE_METRIC_KEYS = PREFIX + f"""
SELECT * FROM (
  SELECT drop_name, 'perf' AS input, horizon, report_date, route, count(*) AS records,
         count(DISTINCT file_id) AS files,
         count(DISTINCT {{{", ".join(f"'{c}': {c}" for c in _PERF_VALUE_COLS)}}}) > 1 AS conflicting
  FROM perf GROUP BY drop_name, horizon, report_date, route
  UNION ALL
  SELECT drop_name, 'delay', horizon, report_date, route, count(*), count(DISTINCT file_id),
         count(DISTINCT {{{", ".join(f"'{c}': {c}" for c in _DELAY_VALUE_COLS)}}}) > 1
  FROM delay GROUP BY drop_name, horizon, report_date, route
) WHERE records > 1
"""

_PERIOD_KEYED = "(SELECT * FROM perf WHERE horizon = 'period' AND report_date IS NOT NULL AND route IS NOT NULL)"

LATE_RESTATEMENTS = PREFIX + f"""
, per_file AS (
  SELECT drop_name, report_date, route, file_id, any_value(modified_at) AS modified_at,
         any_value(file_name) AS file_name, arg_max({{'v': attainment_pct}}, src_row).v AS attainment_pct
  FROM {_PERIOD_KEYED} GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER w_first AS rf, row_number() OVER w_last AS rl, count(*) OVER (PARTITION BY drop_name, report_date, route) AS files
  FROM per_file
  WINDOW w_first AS (PARTITION BY drop_name, report_date, route ORDER BY modified_at, file_name, file_id),
         w_last AS (PARTITION BY drop_name, report_date, route ORDER BY modified_at DESC, file_name DESC, file_id DESC)
)
SELECT f.drop_name, f.report_date, f.route, f.files, f.file_id AS first_file_id, l.file_id AS last_file_id,
       f.attainment_pct AS first_attainment, l.attainment_pct AS last_attainment
FROM ranked f JOIN ranked l USING (drop_name, report_date, route)
WHERE f.rf = 1 AND l.rl = 1 AND f.files >= 2
"""

_LATEST = f"""
  SELECT drop_name, report_date, route,
         arg_max({{'v': gap_pct}}, (modified_at, file_name, file_id, src_row)).v AS gap_pct
  FROM {_PERIOD_KEYED} GROUP BY ALL
"""

WORST_ROUTES_TOP10 = PREFIX + f"""
SELECT drop_name, report_date, CAST(rank AS INTEGER) AS rank, route, gap_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY drop_name, report_date ORDER BY gap_pct, route) AS rank
  FROM ({_LATEST}) WHERE gap_pct IS NOT NULL
) WHERE rank <= 10
"""

ROUTE_FAILURE_STREAKS = PREFIX + f"""
, days AS (SELECT DISTINCT drop_name, route, report_date FROM {_PERIOD_KEYED}),
runs AS (
  SELECT drop_name, route, min(report_date) AS s, max(report_date) AS e, count(*) AS n
  FROM (SELECT *, report_date - CAST(row_number() OVER (PARTITION BY drop_name, route ORDER BY report_date) AS INTEGER) AS island FROM days)
  GROUP BY drop_name, route, island
)
SELECT drop_name, route, n AS longest_streak, s AS streak_start, e AS streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY drop_name, route ORDER BY n DESC, s) AS k FROM runs
) WHERE k = 1
"""

SNAPSHOT_VERSION_CHANGES = PREFIX + f"""
, versions AS (
  SELECT file_id, drop_name, row_number() OVER (PARTITION BY drop_name ORDER BY file_name DESC, modified_at DESC, file_id DESC) AS v
  FROM manifest WHERE readable AND is_snapshot
), rows AS (
  SELECT s.drop_name, {_text('a.route')} AS route, a.src_row, v.v, {_typed('a.gap_raw', 'double')} / 10000.0 AS gap
  FROM all_routes a JOIN versions v USING (file_id) JOIN manifest s USING (file_id)
  WHERE v.v <= 2 AND NOT {_fails('a.gap_raw', 'double')}
)
SELECT drop_name, route, latest_gap, previous_gap, latest_gap - previous_gap AS change FROM (
  SELECT drop_name, route,
         (arg_min({{'g': gap}}, src_row) FILTER (WHERE v = 1)).g AS latest_gap,
         (arg_min({{'g': gap}}, src_row) FILTER (WHERE v = 2)).g AS previous_gap
  FROM rows WHERE route IS NOT NULL GROUP BY ALL
)
"""

_FILLED_PLAN = _PLAN_CTES + f"""
, plan AS (
  SELECT drop_name, src_row, province, route, core_stage, {_STAGE_CASE} AS stage FROM filled
)
"""

PLAN_STAGE_CLASS = _FILLED_PLAN + "SELECT drop_name, src_row, stage FROM plan"

PLAN_STAGE_MENTIONS = _FILLED_PLAN + "SELECT drop_name, src_row, " + ", ".join(
    f"coalesce(contains(core_stage, '{k}'), false) AS mentions_{s}"
    for s, k in (("routing", "路由"), ("handover", "交件"), ("outbound", "出港"), ("linehaul", "运输"),
                 ("inbound", "进港"), ("delivery", "派签"))
) + " FROM plan"

PLAN_STAGE_LOAD = _FILLED_PLAN + """
SELECT drop_name, province, stage, count(*) AS plan_rows, count(DISTINCT route) AS routes FROM plan GROUP BY ALL
"""

REVIEW_STATUS_SUMMARY = f"""
SELECT drop_name, province, count(DISTINCT src_row) AS plan_rows,
       count(DISTINCT src_row) FILTER (WHERE review_status = '消除') AS eliminated,
       count(DISTINCT src_row) FILTER (WHERE review_status <> '消除') AS still_failing
FROM ({PROVINCE_REVIEW}) GROUP BY ALL
"""

ELIMINATED_PLAN_ROUTES = _FILLED_PLAN + """
, daily AS (SELECT DISTINCT drop_name, route FROM pairs WHERE horizon = 'daily')
SELECT p.drop_name, p.route, count(DISTINCT p.src_row) AS plan_rows
FROM plan p WHERE p.route IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM daily d WHERE d.drop_name = p.drop_name AND d.route IS NOT DISTINCT FROM p.route)
GROUP BY ALL
"""

_TOP3 = ("路由", "网点交件", "中心出港操作", "干线运输", "中心进港操作", "网点派签")

TOP3_STAGE_CHECK = PREFIX + f"""
, parts AS (
  SELECT file_id, src_row, top3_stages, list_transform(string_split(top3_stages, ','), lambda x: trim(x)) AS p,
         [{", ".join(f"coalesce({q}, 0)" for q in _QTY)}] AS counts
  FROM delay
), named AS (
  SELECT *, list_distinct(list_filter(p, lambda x: list_contains([{", ".join(f"'{t}'" for t in _TOP3)}], x))) AS known,
         [{", ".join(f"list_contains(p, '{t}')" for t in _TOP3)}] AS hit
  FROM parts
)
SELECT file_id, src_row, CAST(coalesce(len(known), 0) AS INTEGER) AS named,
       CASE WHEN top3_stages IS NULL THEN NULL
            ELSE len(known) = 3 AND len(known) = len(list_filter(p, lambda x: list_contains([{", ".join(f"'{t}'" for t in _TOP3)}], x)))
                 AND len(p) = len(list_filter(p, lambda x: list_contains([{", ".join(f"'{t}'" for t in _TOP3)}], x)))
                 AND coalesce(list_min(list_filter(counts, lambda c, i: hit[i])), 9e18)
                     >= coalesce(list_max(list_filter(counts, lambda c, i: NOT hit[i])), -9e18)
       END AS matches
FROM named
"""

UNMATCHED_PERF_ROWS = PREFIX + """
SELECT p.file_id, p.src_row, p.drop_name, p.horizon, p.report_date, p.route FROM perf p
WHERE NOT EXISTS (SELECT 1 FROM delay d WHERE d.drop_name = p.drop_name AND d.horizon = p.horizon
                  AND d.report_date IS NOT DISTINCT FROM p.report_date AND d.route IS NOT DISTINCT FROM p.route)
"""

ORPHAN_DELAY_ROWS = PREFIX + """
SELECT d.file_id, d.src_row, d.drop_name, d.horizon, d.report_date, d.route, d.unmet_qty FROM delay d
WHERE NOT EXISTS (SELECT 1 FROM perf p WHERE d.drop_name = p.drop_name AND d.horizon = p.horizon
                  AND d.report_date IS NOT DISTINCT FROM p.report_date AND d.route IS NOT DISTINCT FROM p.route)
"""
