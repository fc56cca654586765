"""Reference SQL for the exact jobs, written for DuckDB over the same tables.

Each constant states what one job returns, independently of the Spark code: the tests
run it with DuckDB on views named after the tables (`lab_results`, `battery_lists`,
`mining_runs`, `mined_itemsets`) and compare the rows. Frequent itemsets are found by a
recursive CTE that extends each basket's subsets in item order, so no miner is shared
with the Spark side. Regular expressions are RE2; the "word start" test is spelled out as
"start of text or a character that is not a letter, a digit or an underscore", which
is the same boundary the Spark patterns use.
"""

from __future__ import annotations


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_NOT_WORD = r"[^\p{L}\p{Nd}_]"
_START = rf"(^|{_NOT_WORD})"

DELIMITER = _lit(r"\\(?s:.)br\\")
JOIN_TEXT = _lit("\\.br\\")
NUMERIC = _lit(
    r"([+-]?\p{Nd}{1,18}|[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)"
    r"([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)"
    r"[fFdD]?)[\x00-\x20]*)"
)
DIGITS = _lit(r"\p{Nd}*")
POS = _lit(rf"{_START}[pP][oO][sS]")
NEG = _lit(rf"{_START}[nN][eE][gG]")
UNIT = _lit(r"[0-9][ \t\n\x0B\f\r]?[a-zA-Z]+/[a-zA-Z]+")
NEGATION = _lit(rf"{_START}(no|not)({_NOT_WORD}|$)|{_START}(non|undetect)")

ALLOW = (
    "'CBC & Differential', 'Complete Blood Count', 'Arterial Gas Plus O2HB', 'Susceptibility', "
    "'BLD CULT C&S Routine', 'Urine C&S', 'Calcium,Ionized Syringe', 'Creatinine,Blood', 'MRSA CULT Screen'"
)

LAB_COLUMNS = (
    "Result, Test_Name, Resulting_Lab_Location, Resulting_Lab_Code, Battery_Code_Ordered, "
    "Test_Code_Ordered, Ordered_Datetime, Order_Number, Patient_MRN, Battery_Name"
)

CLASSES = ["numeric", "posneg", "range", "unit", "other"]
GROUPS = ["resultOnly", "resultWithComment"]
NEGATION_METRICS = ["present", "present_no", "detect", "detect_no", "both", "both_no"]
POLARITY_METRICS = ["present", "present_pos", "present_neg", "detect", "detect_pos", "detect_neg", "total"]


def _class_of(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN NULL "
        f"WHEN regexp_full_match({v}, {NUMERIC}) THEN 'numeric' "
        f"WHEN regexp_matches({v}, {POS}) OR regexp_matches({v}, {NEG}) THEN 'posneg' "
        f"WHEN contains({v}, '<') OR contains({v}, '>') OR contains({v}, '=') THEN 'range' "
        f"WHEN regexp_matches({v}, {UNIT}) THEN 'unit' ELSE 'other' END"
    )


# Value, comment, group and class of every lab row.
_PARSED = f"""split AS (
  SELECT *, string_split_regex(Result, {DELIMITER}) AS _p FROM lab_results
), pieces AS (
  SELECT *, _p[1] AS value,
    coalesce(list_max(list_transform(_p, lambda x, i: CASE WHEN x <> '' THEN i END)), 0) AS _n
  FROM split
), parsed AS (
  SELECT *,
    CASE WHEN Result IS NULL THEN NULL WHEN _n > 1 THEN 'resultWithComment' ELSE 'resultOnly' END AS result_group,
    CASE WHEN _n > 1 THEN array_to_string(_p[2:_n], {JOIN_TEXT}) END AS comment,
    {_class_of('value')} AS result_class
  FROM pieces
)"""

# Keyword, negation and polarity flags of every lab row, on the lower-cased text.
_FLAGS = f"""lowered AS (
  SELECT *, lower(Result) AS _low FROM lab_results
), flags AS (
  SELECT *, contains(_low, 'present') AS present, contains(_low, 'detect') AS detect,
    regexp_matches(_low, {NEGATION}) AS negated, regexp_matches(_low, {POS}) AS pos,
    regexp_matches(_low, {NEG}) AS neg
  FROM lowered
)"""

SPLIT_RESULT = f"""WITH {_PARSED}
SELECT Result, Test_Name, value, comment, result_group FROM parsed"""

CLASSIFY_RESULTS = f"""WITH {_PARSED}
SELECT Result, Test_Name, value, result_group, result_class FROM parsed"""

RESULT_FLAGS = f"""WITH {_PARSED}
SELECT Result, value,
  regexp_full_match(value, {NUMERIC}) AS is_numeric,
  regexp_full_match(value, {DIGITS}) AS is_digits,
  regexp_matches(value, {POS}) AS has_pos,
  regexp_matches(value, {NEG}) AS has_neg,
  contains(value, '<') OR contains(value, '>') OR contains(value, '=') AS has_range,
  regexp_matches(value, {UNIT}) AS has_unit
FROM parsed"""

KEYWORD_FLAGS = f"""WITH {_FLAGS}
SELECT Result, Test_Name, present, detect, negated, pos, neg FROM flags"""

UNCLASSIFIED_RESULTS = f"""WITH {_PARSED}
SELECT Result, Test_Name, value, comment, result_group FROM parsed
WHERE Result IS NOT NULL AND result_class = 'other'"""

UNCLASSIFIED_VALUE_COUNTS = f"""WITH {_PARSED}
SELECT value, count(*)::BIGINT AS n FROM parsed
WHERE Result IS NOT NULL AND result_class = 'other' GROUP BY value"""

UNIT_TEXT = _lit(r"[0-9][ \t\n\x0B\f\r]?([a-zA-Z]+/[a-zA-Z]+)")

RESULT_UNITS_BY_TEST = f"""WITH {_PARSED}
SELECT Test_Name, regexp_extract(value, {UNIT_TEXT}, 1) AS unit, count(*)::BIGINT AS n
FROM parsed WHERE Result IS NOT NULL AND Test_Name IS NOT NULL AND regexp_matches(value, {UNIT})
GROUP BY Test_Name, regexp_extract(value, {UNIT_TEXT}, 1)"""

DUPLICATE_RESULT_ROWS = f"""SELECT {LAB_COLUMNS}, count(*)::BIGINT AS copies
FROM lab_results GROUP BY {LAB_COLUMNS} HAVING count(*) > 1"""

RESULTS_FOR_TEST = f"SELECT {LAB_COLUMNS} FROM lab_results WHERE Test_Name = 'Glucose'"

LAB_RESULTS_SCAN = f"SELECT {LAB_COLUMNS} FROM lab_results"

LAB_RESULTS_LANDING = f"""SELECT {LAB_COLUMNS}, CAST(date_trunc('month', Ordered_Datetime) AS DATE) AS order_month
FROM lab_results"""


def _unpivot(source: str, keys: str, group: str, metrics: list[str], wide_prefix: str = "") -> str:
    """One row per metric from a wide row: (keys..., result_group, metric, label, n)."""
    parts = [
        f"SELECT {keys}{group} AS result_group, '{m}' AS metric, {group} || '_{m}' AS label, "
        f"CAST({wide_prefix}\"{m}\" AS BIGINT) AS n FROM {source}"
        for m in metrics
    ]
    return "\nUNION ALL\n".join(parts)


def _summary_sql(where: str, keys: list[str], group_expr: str, metrics: list[str], conditions: dict[str, str], base: str, cte: str) -> str:
    key_sel = "".join(f"{k}, " for k in keys)
    group_by = f" GROUP BY {', '.join(keys)}" if keys else ""
    aggs = ", ".join(
        f"{'count(*)' if m == 'total' else 'count_if(' + conditions[m] + ')'} AS \"{m}\"" for m in metrics
    )
    wide = f"wide AS (SELECT {key_sel}{aggs} FROM {base} WHERE {where}{group_by})"
    return f"WITH {cte}, {wide}\n" + _unpivot("wide", key_sel, group_expr, metrics)


_KEYWORD_CONDITIONS = {
    "present": "present",
    "present_no": "present AND negated",
    "detect": "detect",
    "detect_no": "detect AND negated",
    "both": "present AND detect",
    "both_no": "present AND detect AND negated",
    "present_pos": "present AND pos",
    "present_neg": "present AND neg",
    "detect_pos": "detect AND pos",
    "detect_neg": "detect AND neg",
}
_CLASS_CONDITIONS = {k: f"result_class = '{k}'" for k in CLASSES}

CLASS_SUMMARY = _summary_sql("Result IS NOT NULL", [], "'all'", CLASSES, _CLASS_CONDITIONS, "parsed", _PARSED)

CLASS_SUMMARY_BY_TEST = _summary_sql(
    "Result IS NOT NULL AND Test_Name IS NOT NULL", ["Test_Name"], "replace(Test_Name, ' ', '')",
    CLASSES, _CLASS_CONDITIONS, "parsed", _PARSED,
)

NEGATION_SUMMARY = _summary_sql("Result IS NOT NULL", [], "'all'", NEGATION_METRICS, _KEYWORD_CONDITIONS, "flags", _FLAGS)
POLARITY_SUMMARY = _summary_sql("Result IS NOT NULL", [], "'all'", POLARITY_METRICS, _KEYWORD_CONDITIONS, "flags", _FLAGS)

NEGATION_SUMMARY_FOR_TEST = _summary_sql(
    "Result IS NOT NULL AND Test_Name = 'MRSA Screen'", [], "'MRSAScreen'", NEGATION_METRICS, _KEYWORD_CONDITIONS, "flags", _FLAGS
)
POLARITY_SUMMARY_FOR_TEST = _summary_sql(
    "Result IS NOT NULL AND Test_Name = 'Urine Culture'", [], "'UrineCulture'", POLARITY_METRICS, _KEYWORD_CONDITIONS, "flags", _FLAGS
)
NEGATION_SUMMARY_BY_TEST = _summary_sql(
    "Result IS NOT NULL AND Test_Name IS NOT NULL", ["Test_Name"], "replace(Test_Name, ' ', '')",
    NEGATION_METRICS, _KEYWORD_CONDITIONS, "flags", _FLAGS,
)
POLARITY_SUMMARY_BY_TEST = _summary_sql(
    "Result IS NOT NULL AND Test_Name IS NOT NULL", ["Test_Name"], "replace(Test_Name, ' ', '')",
    POLARITY_METRICS, _KEYWORD_CONDITIONS, "flags", _FLAGS,
)


def _result_summary(keys: list[tuple[str, str]]) -> str:
    """The ten counts per key; `keys` holds (expression, output name) pairs."""
    key_sel = "".join(f"{e} AS {a}, " for e, a in keys)
    out_sel = "".join(f"{a}, " for _, a in keys)
    group_by = f" GROUP BY {', '.join(e for e, _ in keys)}" if keys else ""
    aggs = ", ".join(
        f"count_if(result_group = '{g}' AND result_class = '{c}') AS {g}_{c}" for g in GROUPS for c in CLASSES
    )
    wide = f"wide AS (SELECT {key_sel}{aggs} FROM parsed WHERE Result IS NOT NULL{group_by})"
    parts = [
        f"SELECT {out_sel}'{g}' AS result_group, '{c}' AS metric, '{g}_{c}' AS label, CAST({g}_{c} AS BIGINT) AS n FROM wide"
        for g in GROUPS
        for c in CLASSES
    ]
    return f"WITH {_PARSED}, {wide}\n" + "\nUNION ALL\n".join(parts)


RESULT_SUMMARY = _result_summary([])
RESULT_SUMMARY_BY_LAB = _result_summary([("Resulting_Lab_Code", "lab_code")])
RESULT_SUMMARY_BY_MONTH = _result_summary([("CAST(date_trunc('month', Ordered_Datetime) AS DATE)", "month")])

TEST_TYPE_COUNTS = "SELECT Test_Name, count(*)::BIGINT AS n FROM lab_results GROUP BY Test_Name"

KEYWORD_SUMMARY_STREAM = (
    f"WITH {_FLAGS}, wide AS (SELECT "
    + ", ".join(
        f"{'count(*)' if m == 'total' else 'count_if(' + _KEYWORD_CONDITIONS[m] + ')'} AS \"{m}\""
        for m in sorted(set(NEGATION_METRICS) | set(POLARITY_METRICS))
    )
    + " FROM flags WHERE Result IS NOT NULL)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{s}' AS summary, '{m}' AS metric, CAST(\"{m}\" AS BIGINT) AS n FROM wide"
        for s, ms in (("negation", NEGATION_METRICS), ("polarity", POLARITY_METRICS))
        for m in ms
    )
)

# ---------------------------------------------------------------- baskets

EXCLUDE_ITEM = "CASE WHEN Battery_Name IS NULL OR Battery_Name = '' OR Battery_Name IN ('Electrolytes') THEN Test_Name ELSE Battery_Name END"
ALLOW_ITEM = f"CASE WHEN Battery_Name IN ({ALLOW}) THEN Battery_Name ELSE Test_Name END"
LISTED_ITEM = (
    "CASE WHEN Battery_Name IS NULL OR Battery_Name = '' OR Battery_Name IN "
    "(SELECT battery_name FROM battery_lists WHERE list_name = 'exclude') THEN Test_Name ELSE Battery_Name END"
)


def _baskets(item: str, group: str | None = None, where: str = "") -> str:
    """CTE `baskets`: (grp, Patient_MRN, Ordered_Datetime, items)."""
    g = group or "0"
    extra = f" AND {where}" if where else ""
    return f"""keyed AS (
  SELECT {g} AS grp, Patient_MRN, Ordered_Datetime, {item} AS item FROM lab_results
  WHERE Patient_MRN IS NOT NULL AND Ordered_Datetime IS NOT NULL{extra}
), baskets AS (
  SELECT grp, Patient_MRN, Ordered_Datetime, list_sort(list(DISTINCT item)) AS items
  FROM keyed WHERE item IS NOT NULL GROUP BY grp, Patient_MRN, Ordered_Datetime
)"""


_BASKETS = _baskets(EXCLUDE_ITEM)

BASKETS = f"WITH {_BASKETS}\nSELECT Patient_MRN, Ordered_Datetime, items FROM baskets"
BASKETS_ALLOW_LIST = f"WITH {_baskets(ALLOW_ITEM)}\nSELECT Patient_MRN, Ordered_Datetime, items FROM baskets"
BASKETS_LISTED_EXCLUSIONS = f"WITH {_baskets(LISTED_ITEM)}\nSELECT Patient_MRN, Ordered_Datetime, items FROM baskets"

BASKET_COUNT = f"WITH {_BASKETS}\nSELECT count(*)::BIGINT AS n_baskets FROM baskets"

BASKET_SIZE_HISTOGRAM = f"""WITH {_BASKETS}
SELECT len(items)::BIGINT AS size, count(*)::BIGINT AS n FROM baskets GROUP BY len(items)"""

ORDER_SIZE_HISTOGRAM = """WITH sizes AS (
  SELECT count(*) AS size FROM lab_results
  WHERE Patient_MRN IS NOT NULL AND Ordered_Datetime IS NOT NULL GROUP BY Patient_MRN, Ordered_Datetime
)
SELECT size::BIGINT AS size, count(*)::BIGINT AS n FROM sizes GROUP BY size"""

_ITEM_COUNTS = f"""{_BASKETS}, item_counts AS (
  SELECT item, count(*)::BIGINT AS n FROM (SELECT unnest(items) AS item FROM baskets) t GROUP BY item
)"""

ITEM_COUNTS = f"WITH {_ITEM_COUNTS}\nSELECT item, n FROM item_counts"

TOP_ITEMS = f"""WITH {_ITEM_COUNTS}
SELECT row_number() OVER (ORDER BY n DESC, item ASC)::BIGINT AS rank, item, n
FROM item_counts ORDER BY n DESC, item ASC LIMIT 20"""

ITEM_PAIR_COUNTS = f"""WITH {_BASKETS}, firsts AS (
  SELECT items, unnest(generate_series(1, len(items))) AS i FROM baskets
), pairs AS (
  SELECT items[i] AS item_a, unnest(items[i + 1:]) AS item_b FROM firsts
)
SELECT item_a, item_b, count(*)::BIGINT AS n FROM pairs GROUP BY item_a, item_b"""

ORDER_LISTS = """SELECT Patient_MRN, Ordered_Datetime,
  Patient_MRN || '::' || strftime(Ordered_Datetime, '%Y-%m-%d %H:%M:%S') || '.' ||
    coalesce(nullif(rtrim(strftime(Ordered_Datetime, '%f'), '0'), ''), '0') AS basket_key,
  list(struct_pack(battery := Battery_Name, test := Test_Name)
       ORDER BY Battery_Name ASC NULLS FIRST, Test_Name ASC NULLS FIRST) AS orders,
  count(*)::BIGINT AS n_rows
FROM lab_results WHERE Patient_MRN IS NOT NULL AND Ordered_Datetime IS NOT NULL
GROUP BY Patient_MRN, Ordered_Datetime"""

BASKET_ORDER_MERGES = f"""WITH {_BASKETS}, orders AS (
  SELECT Patient_MRN, Ordered_Datetime, count(DISTINCT Order_Number)::BIGINT AS n_orders, count(*)::BIGINT AS n_rows
  FROM lab_results WHERE Patient_MRN IS NOT NULL AND Ordered_Datetime IS NOT NULL
  GROUP BY Patient_MRN, Ordered_Datetime
)
SELECT o.Patient_MRN, o.Ordered_Datetime, o.n_orders, o.n_rows FROM orders o
WHERE EXISTS (SELECT 1 FROM baskets b WHERE b.Patient_MRN = o.Patient_MRN AND b.Ordered_Datetime = o.Ordered_Datetime)"""

BASKET_REJECTS = f"""SELECT {LAB_COLUMNS},
  CASE WHEN Patient_MRN IS NULL THEN 'no_patient' WHEN Ordered_Datetime IS NULL THEN 'no_time' ELSE 'no_item' END AS reason
FROM lab_results
WHERE Patient_MRN IS NULL OR Ordered_Datetime IS NULL OR ({EXCLUDE_ITEM}) IS NULL"""

COUNT_REPORT = f"""WITH {_ITEM_COUNTS}, top AS (
  SELECT item, n FROM item_counts ORDER BY n DESC, item ASC LIMIT 20
), sizes AS (
  SELECT count(*) AS size FROM lab_results
  WHERE Patient_MRN IS NOT NULL AND Ordered_Datetime IS NOT NULL GROUP BY Patient_MRN, Ordered_Datetime
)
SELECT 'order_sizes' AS report, CAST(size AS VARCHAR) || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM sizes GROUP BY size
UNION ALL
SELECT 'basket_sizes', CAST(len(items) AS VARCHAR) || chr(9) || CAST(count(*) AS VARCHAR) FROM baskets GROUP BY len(items)
UNION ALL
SELECT 'top_items', item || chr(9) || CAST(n AS VARCHAR) FROM top"""

# ---------------------------------------------------------------- itemsets and rules


def _mining(min_support: float = 0.05) -> str:
    """CTEs over `baskets` (grp, ..., items): `tot` (grp, n, need) and `fsets` (grp, items,
    freq, support, n), all frequent itemsets of every group."""
    return f"""tot AS (
  SELECT grp, count(*)::BIGINT AS n, CAST(ceil(CAST({min_support!r} AS DOUBLE) * count(*)) AS BIGINT) AS need
  FROM baskets GROUP BY grp
), ic AS (
  SELECT grp, item, count(*) AS c FROM (SELECT grp, unnest(items) AS item FROM baskets) t GROUP BY grp, item
), fi AS (
  SELECT ic.grp, ic.item FROM ic JOIN tot ON tot.grp = ic.grp WHERE ic.c >= tot.need
), bid AS (
  SELECT row_number() OVER () AS id, grp, items FROM baskets
), pruned AS (
  SELECT u.id, u.grp, list_sort(list(u.item)) AS items
  FROM (SELECT id, grp, unnest(items) AS item FROM bid) u JOIN fi ON fi.grp = u.grp AND fi.item = u.item
  GROUP BY u.id, u.grp
), pat AS (
  SELECT grp, items, count(*) AS w FROM pruned GROUP BY grp, items
), sub(grp, pitems, itemset, pos, w) AS (
  SELECT grp, pitems, [pitems[pos]], pos, w
  FROM (SELECT grp, items AS pitems, unnest(generate_series(1, len(items))) AS pos, w FROM pat) t
  UNION ALL
  SELECT grp, pitems, list_append(itemset, pitems[j]), j, w
  FROM (SELECT grp, pitems, itemset, w, unnest(generate_series(pos + 1, len(pitems))) AS j FROM sub) t
), counted AS (
  SELECT grp, itemset AS items, sum(w)::BIGINT AS freq FROM sub GROUP BY grp, itemset
), fsets AS (
  SELECT c.grp, c.items, c.freq, CAST(c.freq AS DOUBLE) / tot.n AS support, tot.n
  FROM counted c JOIN tot ON tot.grp = c.grp WHERE c.freq >= tot.need
)"""


def _rules(min_confidence: float = 0.8) -> str:
    """CTE `rules` over `fsets`: (grp, antecedent, consequent, u, a, c, n) kept at the
    confidence threshold."""
    return f"""cand AS (
  SELECT grp, list_filter(items, lambda x: x <> y) AS antecedent, [y] AS consequent, freq AS u, n
  FROM (SELECT grp, items, freq, n, unnest(items) AS y FROM fsets WHERE len(items) >= 2) t
), rules AS (
  SELECT c.grp, c.antecedent, c.consequent, c.u, a.freq AS a, s.freq AS c, c.n
  FROM cand c
  JOIN fsets a ON a.grp = c.grp AND a.items = c.antecedent
  JOIN fsets s ON s.grp = c.grp AND s.items = c.consequent
  WHERE CAST(c.u AS DOUBLE) / CAST(a.freq AS DOUBLE) >= {min_confidence!r}
)"""


_MEASURES = """u AS freq_union, a AS freq_antecedent, c AS freq_consequent,
  CAST(u AS DOUBLE) / CAST(n AS DOUBLE) AS support,
  CAST(u AS DOUBLE) / CAST(a AS DOUBLE) AS confidence,
  CAST(n AS DOUBLE) * CAST(u AS DOUBLE) / (CAST(a AS DOUBLE) * CAST(c AS DOUBLE)) AS lift,
  CASE WHEN u = a THEN -1.0 ELSE (1.0 - CAST(u AS DOUBLE) / CAST(n AS DOUBLE)) / (1.0 - CAST(u AS DOUBLE) / CAST(a AS DOUBLE)) END AS conviction"""

FREQUENT_ITEMSETS = f"WITH RECURSIVE {_BASKETS}, {_mining()}\nSELECT items, freq, support FROM fsets"

_MONTH = "CAST(date_trunc('month', Ordered_Datetime) AS DATE)"

FREQUENT_ITEMSETS_BY_MONTH = (
    f"WITH RECURSIVE {_baskets(EXCLUDE_ITEM, _MONTH)}, {_mining()}\n"
    "SELECT grp AS month, items, freq, support FROM fsets"
)

RULE_CANDIDATES = f"""WITH RECURSIVE {_BASKETS}, {_mining()}
SELECT list_filter(items, lambda x: x <> y) AS antecedent, [y] AS consequent, freq AS freq_union
FROM (SELECT items, freq, unnest(items) AS y FROM fsets WHERE len(items) >= 2) t"""

RULES_CONFIDENCE = f"""WITH RECURSIVE {_BASKETS}, {_mining()}, {_rules()}
SELECT antecedent, consequent, u AS freq_union, a AS freq_antecedent,
  CAST(u AS DOUBLE) / CAST(a AS DOUBLE) AS confidence FROM rules"""

RULES_RAW_LIFT = f"""WITH RECURSIVE {_BASKETS}, {_mining()}, {_rules()}
SELECT antecedent, consequent, u AS freq_union, a AS freq_antecedent, c AS freq_consequent,
  CAST(u AS DOUBLE) / CAST(a AS DOUBLE) AS confidence,
  CAST(u AS DOUBLE) / (CAST(a AS DOUBLE) * CAST(c AS DOUBLE)) AS raw_lift FROM rules"""

RULES_MEASURES = f"""WITH RECURSIVE {_BASKETS}, {_mining()}, {_rules()}
SELECT antecedent, consequent, {_MEASURES} FROM rules"""

RULES_STANDARD_CONVICTION = f"""WITH RECURSIVE {_BASKETS}, {_mining()}, {_rules()}
SELECT antecedent, consequent, {_MEASURES},
  CASE WHEN u = a THEN NULL ELSE (1.0 - CAST(c AS DOUBLE) / CAST(n AS DOUBLE)) / (1.0 - CAST(u AS DOUBLE) / CAST(a AS DOUBLE)) END AS conviction_standard
FROM rules"""

RULES_ALLOW_LIST = f"""WITH RECURSIVE {_baskets(ALLOW_ITEM)}, {_mining()}, {_rules()}
SELECT antecedent, consequent, {_MEASURES} FROM rules"""

RULES_BY_MONTH = f"""WITH RECURSIVE {_baskets(EXCLUDE_ITEM, _MONTH)}, {_mining()}, {_rules()}
SELECT grp AS month, antecedent, consequent, {_MEASURES} FROM rules"""

RULES_BY_SITE = f"""WITH RECURSIVE {_baskets(EXCLUDE_ITEM, 'Resulting_Lab_Code', 'Resulting_Lab_Code IS NOT NULL')}, {_mining()}, {_rules()}
SELECT grp AS site, antecedent, consequent, {_MEASURES} FROM rules"""

TOP_RULES_BY_LIFT = f"""WITH RECURSIVE {_BASKETS}, {_mining()}, {_rules()}, measured AS (
  SELECT antecedent, consequent, {_MEASURES} FROM rules
)
SELECT row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, '::'), array_to_string(consequent, '::'))::BIGINT AS rank, *
FROM measured
ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, '::'), array_to_string(consequent, '::') LIMIT 20"""

TEST_RECOMMENDATIONS = f"""WITH RECURSIVE {_BASKETS}, {_mining()}, {_rules()}
SELECT b.Patient_MRN, b.Ordered_Datetime, b.items,
  coalesce((SELECT list_sort(list(DISTINCT r.consequent[1])) FROM rules r
            WHERE list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent[1])),
           CAST([] AS VARCHAR[])) AS recommended
FROM baskets b"""

_SUPPLIED = """sets AS (
  SELECT run_id AS grp, list_sort(items) AS items, max(freq)::BIGINT AS freq FROM mined_itemsets GROUP BY run_id, list_sort(items)
), fsets AS (
  SELECT s.grp, s.items, s.freq, r.n_baskets AS n FROM sets s JOIN mining_runs r ON r.run_id = s.grp
)"""

RULES_FROM_SUPPLIED_ITEMSETS = f"""WITH {_SUPPLIED}, {_rules()}
SELECT grp AS run_id, antecedent, consequent, {_MEASURES} FROM rules"""

SUPPLIED_ITEMSET_GAPS = """WITH sets AS (
  SELECT DISTINCT run_id, list_sort(items) AS items FROM mined_itemsets
), subs AS (
  SELECT run_id, items, list_filter(items, lambda x: x <> y) AS missing
  FROM (SELECT run_id, items, unnest(items) AS y FROM sets WHERE len(items) >= 2) t
)
SELECT s.run_id, s.items, s.missing FROM subs s
WHERE NOT EXISTS (SELECT 1 FROM sets t WHERE t.run_id = s.run_id AND t.items = s.missing)"""

# Every job with reference SQL, by job name.
BY_JOB = {
    "split_result": SPLIT_RESULT,
    "result_flags": RESULT_FLAGS,
    "classify_results": CLASSIFY_RESULTS,
    "keyword_flags": KEYWORD_FLAGS,
    "unclassified_results": UNCLASSIFIED_RESULTS,
    "unclassified_value_counts": UNCLASSIFIED_VALUE_COUNTS,
    "duplicate_result_rows": DUPLICATE_RESULT_ROWS,
    "result_units_by_test": RESULT_UNITS_BY_TEST,
    "results_for_test": RESULTS_FOR_TEST,
    "lab_results_scan": LAB_RESULTS_SCAN,
    "lab_results_landing": LAB_RESULTS_LANDING,
    "class_summary": CLASS_SUMMARY,
    "class_summary_by_test": CLASS_SUMMARY_BY_TEST,
    "result_summary": RESULT_SUMMARY,
    "result_summary_job": RESULT_SUMMARY,
    "result_summary_stream": RESULT_SUMMARY,
    "result_summary_by_lab": RESULT_SUMMARY_BY_LAB,
    "result_summary_by_month": RESULT_SUMMARY_BY_MONTH,
    "basket_order_merges": BASKET_ORDER_MERGES,
    "negation_summary": NEGATION_SUMMARY,
    "polarity_summary": POLARITY_SUMMARY,
    "negation_summary_for_test": NEGATION_SUMMARY_FOR_TEST,
    "polarity_summary_for_test": POLARITY_SUMMARY_FOR_TEST,
    "negation_summary_by_test": NEGATION_SUMMARY_BY_TEST,
    "polarity_summary_by_test": POLARITY_SUMMARY_BY_TEST,
    "keyword_summary_stream": KEYWORD_SUMMARY_STREAM,
    "test_type_counts": TEST_TYPE_COUNTS,
    "test_type_counts_stream": TEST_TYPE_COUNTS,
    "order_lists": ORDER_LISTS,
    "baskets": BASKETS,
    "baskets_stream": BASKETS,
    "baskets_allow_list": BASKETS_ALLOW_LIST,
    "baskets_listed_exclusions": BASKETS_LISTED_EXCLUSIONS,
    "basket_count": BASKET_COUNT,
    "basket_rejects": BASKET_REJECTS,
    "order_size_histogram": ORDER_SIZE_HISTOGRAM,
    "basket_size_histogram": BASKET_SIZE_HISTOGRAM,
    "item_counts": ITEM_COUNTS,
    "item_counts_stream": ITEM_COUNTS,
    "top_items": TOP_ITEMS,
    "item_pair_counts": ITEM_PAIR_COUNTS,
    "count_report": COUNT_REPORT,
    "frequent_itemsets": FREQUENT_ITEMSETS,
    "frequent_itemsets_by_month": FREQUENT_ITEMSETS_BY_MONTH,
    "rule_candidates": RULE_CANDIDATES,
    "rules_confidence": RULES_CONFIDENCE,
    "rules_raw_lift": RULES_RAW_LIFT,
    "rules_measures": RULES_MEASURES,
    "order_mining_job": RULES_MEASURES,
    "rules_standard_conviction": RULES_STANDARD_CONVICTION,
    "rules_allow_list": RULES_ALLOW_LIST,
    "rules_by_month": RULES_BY_MONTH,
    "rules_by_site": RULES_BY_SITE,
    "top_rules_by_lift": TOP_RULES_BY_LIFT,
    "test_recommendations": TEST_RECOMMENDATIONS,
    "rules_from_supplied_itemsets": RULES_FROM_SUPPLIED_ITEMSETS,
    "supplied_itemset_gaps": SUPPLIED_ITEMSET_GAPS,
}
