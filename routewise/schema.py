"""Vocabulary of the landing data: labels, stages, tokens and output layouts.

Everything that must match the source spreadsheets exactly (Chinese header
labels, stage keywords, role tokens, the "eliminated" marker) is stated here
once, in natural order, so the rest of the library can stay in English.
"""

from __future__ import annotations

# Text values that mean "no value" in the landing files.
MISSING_TOKENS = (
    "NA", "N/A", "#N/A", "null", "NaN", "nan", "None", "NULL", "n/a", "<NA>",
)

# File-name substrings that assign a landed file to a report input.
ROLE_TOKENS = {
    "perf": "城市线路",
    "delay": "延误量",
    "plan": "省区",
    "snapshot": "全量线路",
}
ROLE_ORDER = ("perf", "delay", "plan", "snapshot")

# File suffixes a folder scan accepts (case-sensitive) and the lock-file prefix.
READABLE_EXTENSIONS = (".csv", ".xlsx")
LOCK_FILE_PREFIX = "~$"

# A file name (suffix included) shorter than this is a daily export.
DAILY_NAME_LIMIT = 15

# The six transport stages in report order: (name, count label, top-3 label, keyword).
STAGES = (
    ("routing", "路由延误量", "路由", "路由"),
    ("handover", "网点交件延误量", "网点交件", "交件"),
    ("outbound", "中心出港操作延误量", "中心出港操作", "出港"),
    ("linehaul", "干线运输延误量", "干线运输", "运输"),
    ("inbound", "中心进港操作延误量", "中心进港操作", "进港"),
    ("delivery", "网点派签延误量", "网点派签", "派签"),
)
STAGE_NAMES = tuple(s[0] for s in STAGES)
STAGE_KEYWORDS = {s[0]: s[3] for s in STAGES}
STAGE_TOP3_LABELS = {s[0]: s[2] for s in STAGES}
STAGE_QTY = tuple(f"{s}_qty" for s in STAGE_NAMES)

# When several stage keywords occur in a plan's free text, the first here wins.
STAGE_PRIORITY = ("outbound", "inbound", "delivery", "handover", "linehaul", "routing")

# Review status of a plan route that no longer appears in the daily report.
ELIMINATED = "消除"

# Header labels of performance and delay exports, mapped to field names.
PERF_LABELS = {
    "日期": "report_date",
    "揽收城市": "origin_city",
    "签收城市": "dest_city",
    "城市线路名称": "route",
    "标准": "standard",
    "达成率(%)": "attainment_pct",
    "与第一差值(%)": "gap_pct",
    "影响量": "impact_qty",
}
DELAY_LABELS = {
    "日期": "report_date",
    "城市线路名称": "route",
    "延误量最大3环节": "top3_stages",
    "线路未达成量": "unmet_qty",
    "路由延误量": "routing_qty",
    "网点交件延误量": "handover_qty",
    "中心出港操作延误量": "outbound_qty",
    "干线运输延误量": "linehaul_qty",
    "中心进港操作延误量": "inbound_qty",
    "网点派签延误量": "delivery_qty",
}
METRIC_LABELS = {**PERF_LABELS, **DELAY_LABELS}

# Header labels of a province action plan (header is its second record).
PLAN_LABELS = {
    "省区": "province",
    "GPT展示日期": "report_date",
    "城市线路名称": "route",
    "与第一差值": "reported_gap",
    "未达成量": "reported_unmet_qty",
    "延误量": "reported_delay_qty",
    "延误占比": "reported_delay_share",
    "核心影响环节": "core_stage",
    "主要点位": "site",
    "改善举措": "measure",
    "责任部门": "department",
    "责任人": "owner",
    "完成日期": "due_date",
}

# Header labels of a route snapshot export.
SNAPSHOT_LABELS = {
    "线路名称": "route",
    "与第一差值(%)": "gap_raw",
}

PERF_FIELDS = tuple(PERF_LABELS.values())
DELAY_FIELDS = tuple(DELAY_LABELS.values())
PLAN_FIELDS = tuple(PLAN_LABELS.values())
SNAPSHOT_FIELDS = tuple(SNAPSHOT_LABELS.values())
PLAN_HEADER_ROW = 2
METRIC_HEADER_ROW = 1

# Typed columns of each input: field -> kind ("text", "date", "double", "long").
PERF_TYPES = {
    "report_date": "date", "origin_city": "text", "dest_city": "text", "route": "text",
    "standard": "text", "attainment_pct": "double", "gap_pct": "double", "impact_qty": "long",
}
DELAY_TYPES = {
    "report_date": "date", "route": "text", "top3_stages": "text", "unmet_qty": "long",
    **{q: "long" for q in STAGE_QTY},
}
SNAPSHOT_TYPES = {"route": "text", "gap_raw": "double"}

# Snapshot gaps are stored in ten-thousandths.
SNAPSHOT_GAP_DIVISOR = 10000.0

# Route report layout: descriptive columns, then each stage count with its share.
ROUTE_REPORT_COLUMNS = (
    "drop_name", "report_date", "origin_city", "dest_city", "route", "top3_stages",
    "standard", "attainment_pct", "gap_pct", "impact_qty", "unmet_qty",
    *[c for s in STAGE_NAMES for c in (f"{s}_qty", f"{s}_share")],
)

# Province review layout (drop and plan record number, then the 24 review columns).
REVIEW_COLUMNS = (
    "drop_name", "src_row", "province", "report_date", "route", "reported_gap",
    "verified_gap", "reported_unmet_qty", "verified_unmet_qty", "reported_delay_qty",
    "verified_delay_qty", "reported_delay_share", "verified_delay_share", "core_stage",
    "site", "measure", "department", "owner", "due_date", "review_status", "full_gap",
    "gap_change", "review_gap", "review_unmet_qty", "review_delay_qty",
    "review_delay_share",
)

# Header labels of the route report as the spreadsheets print them.
ROUTE_REPORT_LABELS = {
    "report_date": "日期",
    "origin_city": "揽收城市",
    "dest_city": "签收城市",
    "route": "城市线路",
    "top3_stages": "延误量最大3环节",
    "standard": "标准时效",
    "attainment_pct": "达成率(%)",
    "gap_pct": "与第一差值(%)",
    "impact_qty": "影响量",
    "unmet_qty": "线路未达成量",
    **{f"{name}_qty": count for name, count, _, _ in STAGES},
    "routing_share": "路由占比",
    "handover_share": "网点交件占比",
    "outbound_share": "中心出港操作占比",
    "linehaul_share": "干线运输占比",
    "inbound_share": "中心进港操作占比",
    "delivery_share": "网点派签占比",
}

# Header labels of the province review as the spreadsheets print them.
REVIEW_LABELS = {
    "province": "省区",
    "report_date": "GPT展示日期",
    "route": "城市线路名称",
    "reported_gap": "与第一差值",
    "verified_gap": "与第一差值（核实）",
    "reported_unmet_qty": "未达成量",
    "verified_unmet_qty": "未达成量（核实）",
    "reported_delay_qty": "延误量",
    "verified_delay_qty": "延误量（核实）",
    "reported_delay_share": "延误占比",
    "verified_delay_share": "延误占比（核实）",
    "core_stage": "核心影响环节",
    "site": "主要点位",
    "measure": "改善举措",
    "department": "责任部门",
    "owner": "责任人",
    "due_date": "完成日期",
    "review_status": "结果（复盘）",
    "full_gap": "与第一差值（全量）",
    "gap_change": "差值变化",
    "review_gap": "与第一差值（复盘）",
    "review_unmet_qty": "未达成量（复盘）",
    "review_delay_qty": "延误量（复盘）",
    "review_delay_share": "延误占比（复盘）",
}

# Names of the three outputs of a review bundle: province summary, daily and period report.
BUNDLE_OUTPUTS = {
    "review": "省区汇总",
    "daily": "单日-GPT",
    "period": "周或月-GPT",
}
