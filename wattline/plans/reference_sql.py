"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant computes the same rows as the Spark query of the same name, over
the landed tables registered as views under their own names (``spot_feed``,
``offer_feed``, ``generation_feed``, ``spot_books``, ``plant_master``,
``plant_registry``, ``name_aliases``, ``operator_overrides``).  They are an
independent statement of what each query returns and are used by the tests to
check the Spark plans.  Default parameters only.
"""

from __future__ import annotations

# ----------------------------------------------------------- text readers

_DECIMAL = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_DATETIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_PYWS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_DECIMAL}') THEN TRY_CAST({x} AS DOUBLE) END)"


def _ts(x: str, allow_date: bool = False) -> str:
    cond = f"regexp_full_match({x}, '{_DATETIME}')"
    if allow_date:
        cond = f"({cond} OR regexp_full_match({x}, '{_DATE}'))"
    return f"(CASE WHEN {cond} THEN TRY_CAST({x} AS TIMESTAMP) END)"


def _name_key(x: str) -> str:
    s = f"strip_accents(upper({x}))"
    s = rf"regexp_replace({s}, '{_PYWS}\p{{Nd}}+$', '')"
    s = rf"regexp_replace({s}, '{_PYWS}G\p{{Nd}}+$', '')"
    s = rf"regexp_replace({s}, '{_PYWS}CC{_PYWS}*\p{{Nd}}*$', ' CC')"
    return f"regexp_replace({s}, '^{_PYWS}+|{_PYWS}+$', '', 'g')"


# -------------------------------------------------------------- clean tables

_SPOT = f"""
sp_rec AS (
  SELECT batch, seq, version, value, {_ts('ts')} AS mts,
         CASE version WHEN 'TX1' THEN 1 WHEN 'TX2' THEN 2 WHEN 'TX3' THEN 3
                      WHEN 'TXF' THEN 4 WHEN 'TXR' THEN 5 ELSE 6 END AS rnk
  FROM spot_feed WHERE variable = 'PB_Nal' AND ts IS NOT NULL),
sp_win AS (
  SELECT * FROM sp_rec
  QUALIFY row_number() OVER (PARTITION BY mts ORDER BY rnk DESC, batch DESC, seq DESC) = 1),
spot_prices AS (
  SELECT CAST(mts AS DATE) AS date, CAST(hour(mts) AS INTEGER) AS hour, {_num('value')} AS price
  FROM sp_win WHERE {_num('value')} IS NOT NULL)"""

_HISTORY = f"""
bk_cells AS (
  SELECT * FROM (SELECT book, sheet_row, date, {", ".join(f"h{h:02d}" for h in range(24))} FROM spot_books)
  UNPIVOT INCLUDE NULLS (cell FOR hcol IN ({", ".join(f"h{h:02d}" for h in range(24))}))),
bk_typed AS (
  SELECT book, sheet_row, CAST({_ts('date', True)} AS DATE) AS date,
         CAST(substr(hcol, 2, 2) AS INTEGER) AS hour, {_num('cell')} AS price
  FROM bk_cells),
spot_history AS (
  SELECT date, hour, price FROM bk_typed WHERE date IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, hour ORDER BY book, sheet_row) = 1)"""

_DIMS = f"""
plants AS (
  SELECT plant_code, regexp_replace(unit_name, '^{_WS}+|{_WS}+$', '', 'g') AS unit_name, gen_type,
         CAST({_ts('commissioned', True)} AS DATE) AS commissioned
  FROM plant_master WHERE plant_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY plant_code ORDER BY row_id) = 1),
opmap AS (
  SELECT name, {_name_key('name')} AS name_key, operator, status, department, municipality
  FROM plant_registry
  QUALIFY row_number() OVER (PARTITION BY {_name_key('name')} ORDER BY row_id) = 1),
all_plants AS (
  SELECT plant_code, unit_name, gen_type, commissioned FROM plants
  UNION ALL
  SELECT o.plant_code, NULL, NULL, NULL FROM operator_overrides o
  WHERE NOT EXISTS (SELECT 1 FROM plants p WHERE p.plant_code = o.plant_code)),
keyed_plants AS (
  SELECT a.*, COALESCE(al.alias, {_name_key('a.unit_name')}) AS lookup_key
  FROM all_plants a LEFT JOIN name_aliases al ON al.name_key = {_name_key('a.unit_name')}),
plant_ops AS (
  SELECT k.plant_code, k.unit_name, k.gen_type, k.commissioned, k.lookup_key,
         COALESCE(ov.operator, om.operator) AS operator
  FROM keyed_plants k
  LEFT JOIN opmap om ON om.name_key = k.lookup_key
  LEFT JOIN operator_overrides ov ON ov.plant_code = k.plant_code)"""

_OFFERS = f"""
of_rec AS (
  SELECT DISTINCT batch, seq, CAST({_ts('ts')} AS DATE) AS date, plant_code, {_num('value')} AS price
  FROM offer_feed WHERE ts IS NOT NULL),
of_bad AS (SELECT DISTINCT batch FROM offer_feed WHERE ts IS NOT NULL AND {_ts('ts')} IS NULL),
of_daily AS (
  SELECT date, plant_code, AVG(price) AS offer_price FROM of_rec
  WHERE batch NOT IN (SELECT batch FROM of_bad) GROUP BY date, plant_code),
offers AS (
  SELECT d.date, p.operator, d.plant_code, p.unit_name, p.gen_type, p.commissioned, d.offer_price
  FROM of_daily d LEFT JOIN plant_ops p ON p.plant_code = d.plant_code)"""

_GENERATION = f"""
gn_rec AS (
  SELECT DISTINCT batch, seq, CAST({_ts('date', True)} AS DATE) AS day, plant_code,
         {_num('actual')} AS actual, {_num('scheduled')} AS scheduled, {_num('redispatched')} AS redispatched
  FROM generation_feed WHERE date IS NOT NULL),
gn_bad AS (SELECT DISTINCT batch FROM generation_feed WHERE date IS NOT NULL AND {_ts('date', True)} IS NULL),
gn_daily AS (
  SELECT day AS date, plant_code, COALESCE(SUM(actual), 0) AS actual,
         COALESCE(SUM(scheduled), 0) AS scheduled, COALESCE(SUM(redispatched), 0) AS redispatched
  FROM gn_rec WHERE batch NOT IN (SELECT batch FROM gn_bad) GROUP BY day, plant_code),
generation AS (
  SELECT d.date, COALESCE(p.operator, 'SIN OPERADOR') AS operator, d.plant_code, p.unit_name, p.gen_type,
         d.actual, d.scheduled, d.redispatched
  FROM gn_daily d LEFT JOIN plant_ops p ON p.plant_code = d.plant_code)"""

_OFFER_DAILY = """
of_period AS (
  SELECT * FROM offers
  WHERE date BETWEEN (SELECT max(date) FROM offers) - 180 AND (SELECT max(date) FROM offers)),
daily AS (
  SELECT operator, gen_type, plant_code, unit_name, date, AVG(offer_price) AS offer_price
  FROM of_period
  WHERE operator IS NOT NULL AND gen_type IS NOT NULL AND plant_code IS NOT NULL
    AND unit_name IS NOT NULL AND date IS NOT NULL
  GROUP BY operator, gen_type, plant_code, unit_name, date),
fences AS (
  SELECT plant_code, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM (SELECT plant_code, quantile_cont(offer_price, 0.25) AS q1, quantile_cont(offer_price, 0.75) AS q3
        FROM daily WHERE offer_price IS NOT NULL GROUP BY plant_code))"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_SPOT_WITH = _with(_SPOT)
_OFFER_WITH = _with(_DIMS, _OFFERS)
_DAILY_WITH = _with(_DIMS, _OFFERS, _OFFER_DAILY)
_GEN_WITH = _with(_DIMS, _GENERATION)

# ------------------------------------------------------------ the queries

BUILD_SPOT_PRICES = _SPOT_WITH + "SELECT date, hour, price FROM spot_prices"

MERGE_SPOT_SOURCES = _with(_SPOT, _HISTORY) + """
SELECT date, hour, COALESCE(s.price, h.price) AS price, s.price AS feed_price, h.price AS book_price,
       s.price - h.price AS difference
FROM spot_prices s FULL JOIN spot_history h USING (date, hour)"""

BUILD_SPOT_HISTORY = _with(_HISTORY) + "SELECT date, hour, price FROM spot_history"

UNPIVOT_SPOT_BOOKS = (
    _with(_HISTORY.replace("FROM spot_books)", "FROM (SELECT DISTINCT * FROM spot_books))", 1))
    + "SELECT book, sheet_row, date, hour, price FROM bk_typed"
)

BUILD_PLANTS = _with(_DIMS) + "SELECT plant_code, unit_name, gen_type, commissioned FROM plants"

BUILD_OPERATOR_MAP = (
    _with(_DIMS) + "SELECT name, name_key, operator, status, department, municipality FROM opmap"
)

RESOLVE_PLANT_OPERATORS = (
    _with(_DIMS)
    + "SELECT plant_code, unit_name, gen_type, commissioned, lookup_key, operator FROM plant_ops"
)

# Distances are counted in bytes here, which is the same for keys in plain letters.
SUGGEST_PLANT_OPERATORS = _with(_DIMS) + """
SELECT p.plant_code, CAST(row_number() OVER (PARTITION BY p.plant_code
         ORDER BY levenshtein(p.lookup_key, m.name_key), m.name_key) AS INTEGER) AS position,
       p.unit_name, p.lookup_key, m.name_key, m.operator,
       CAST(levenshtein(p.lookup_key, m.name_key) AS INTEGER) AS distance
FROM plant_ops p, opmap m
WHERE p.operator IS NULL AND p.lookup_key IS NOT NULL AND m.name_key IS NOT NULL AND m.operator IS NOT NULL
QUALIFY position <= 5"""

NORMALIZE_PLANT_NAMES = f"""
SELECT name, {_name_key('name')} AS name_key FROM (
  SELECT unit_name AS name FROM plant_master UNION SELECT name FROM plant_registry)
WHERE name IS NOT NULL"""

BUILD_OFFERS = _OFFER_WITH + (
    "SELECT date, operator, plant_code, unit_name, gen_type, commissioned, offer_price FROM offers"
)

BUILD_GENERATION = _GEN_WITH + (
    "SELECT date, operator, plant_code, unit_name, gen_type, actual, scheduled, redispatched FROM generation"
)

AUDIT_UNMATCHED_OFFER_PLANTS = _OFFER_WITH + """
SELECT DISTINCT plant_code, unit_name, gen_type FROM offers
WHERE operator IS NULL OR operator = 'SIN OPERADOR'"""

AUDIT_UNMATCHED_GENERATION_PLANTS = _GEN_WITH + """
SELECT DISTINCT plant_code, unit_name, gen_type FROM generation
WHERE operator IS NULL OR operator = 'SIN OPERADOR'"""

SPOT_PERIOD_SUMMARY = _SPOT_WITH + """
SELECT AVG(price) AS mean_price, MAX(price) AS max_price, MIN(price) AS min_price,
       COUNT(DISTINCT date) AS days FROM spot_prices"""

SPOT_DAILY_STATS = _SPOT_WITH + """
SELECT date, AVG(price) AS mean_price, MIN(price) AS min_price, MAX(price) AS max_price
FROM spot_prices GROUP BY date"""

SPOT_MONTHLY_DISTRIBUTION = _SPOT_WITH + """
, d AS (SELECT date, AVG(price) AS m FROM spot_prices GROUP BY date)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, MIN(m) AS min_price,
       quantile_cont(m, 0.25) AS p25_price, quantile_cont(m, 0.5) AS median_price,
       AVG(m) AS mean_price, quantile_cont(m, 0.75) AS p75_price, MAX(m) AS max_price
FROM d GROUP BY 1"""

SPOT_HOUR_OF_DAY_PROFILE = _SPOT_WITH + """
SELECT hour, AVG(price) AS mean_price, quantile_cont(price, 0.25) AS p25_price,
       quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS p75_price,
       COUNT(DISTINCT date) AS days
FROM spot_prices GROUP BY hour"""

SPOT_HOURLY_MATRIX = _SPOT_WITH + """
, w AS (SELECT * FROM spot_prices
        WHERE date BETWEEN (SELECT max(date) FROM spot_prices) - 30 AND (SELECT max(date) FROM spot_prices))
SELECT date, """ + ", ".join(
    f"AVG(price) FILTER (WHERE hour = {h}) AS h{h}" for h in range(24)
) + " FROM w GROUP BY date"

SPOT_HOUR_COVERAGE = _SPOT_WITH + """
, cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
          FROM spot_prices),
hrs AS (SELECT date, list(DISTINCT hour) AS hs FROM spot_prices GROUP BY date)
SELECT cal.date, CAST(COALESCE(len(hs), 0) AS INTEGER) AS hours,
       list_sort(list_filter(range(24), lambda x: NOT list_contains(COALESCE(hs, []), x)))::INTEGER[]
         AS missing
FROM cal LEFT JOIN hrs USING (date)"""

SPOT_VERSION_AUDIT = _SPOT_WITH + f"""
, recs AS (SELECT DISTINCT batch, seq, mts, version FROM sp_rec),
counts AS (SELECT mts, COUNT(*) AS records, COUNT(DISTINCT COALESCE(version, chr(0))) AS versions
           FROM recs GROUP BY mts)
SELECT CAST(w.mts AS DATE) AS date, CAST(hour(w.mts) AS INTEGER) AS hour, c.records, c.versions,
       w.version AS winner_version, w.value AS winner_value, {_num('w.value')} AS price,
       {_num('w.value')} IS NOT NULL AS kept
FROM sp_win w JOIN counts c USING (mts)"""

LATE_CORRECTION_REPORT = _SPOT_WITH + f"""
, firsts AS (
  SELECT mts, version AS first_version, {_num('value')} AS first_price FROM sp_rec
  WHERE {_num('value')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mts ORDER BY batch, seq) = 1)
SELECT CAST(w.mts AS DATE) AS date, CAST(hour(w.mts) AS INTEGER) AS hour,
       f.first_version, f.first_price, w.version AS final_version, {_num('w.value')} AS final_price,
       {_num('w.value')} - f.first_price AS change
FROM sp_win w JOIN firsts f USING (mts) WHERE {_num('w.value')} IS NOT NULL"""

SPOT_TABLE_PROFILE = _with(_SPOT, _HISTORY) + """
SELECT 'spot_prices' AS "table", COUNT(*) AS rows, MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT date) AS days, COUNT(*) FILTER (WHERE price IS NULL) AS null_prices FROM spot_prices
UNION ALL
SELECT 'spot_history', COUNT(*), MIN(date), MAX(date), COUNT(DISTINCT date),
       COUNT(*) FILTER (WHERE price IS NULL) FROM spot_history"""

OFFER_DAILY_BY_PLANT = _DAILY_WITH + "SELECT * FROM daily"

OFFER_DAILY_BY_PLANT_CLEAN = _DAILY_WITH + """
SELECT d.operator, d.gen_type, d.plant_code, d.unit_name, d.date, d.offer_price
FROM daily d JOIN fences f USING (plant_code)
WHERE d.offer_price BETWEEN f.lower AND f.upper"""

OFFER_OUTLIERS = _DAILY_WITH + """
SELECT d.operator, d.gen_type, d.plant_code, d.unit_name, d.date, d.offer_price,
       f.q1, f.q3, f.lower, f.upper
FROM daily d JOIN fences f USING (plant_code)
WHERE d.offer_price IS NOT NULL AND NOT (d.offer_price BETWEEN f.lower AND f.upper)"""

OFFER_OPERATOR_MATRIX = _DAILY_WITH + """
, cells AS (SELECT operator, date, AVG(offer_price) AS cell FROM daily GROUP BY operator, date),
ranking AS (SELECT operator, row_number() OVER (ORDER BY AVG(cell) DESC NULLS LAST, operator) AS position
            FROM cells GROUP BY operator)
SELECT operator, date, CAST(round_even(cell, 0) AS BIGINT) AS price, CAST(position AS INTEGER) AS position
FROM cells JOIN ranking USING (operator)"""

OFFER_TYPE_MATRIX = _DAILY_WITH + """
, cells AS (SELECT gen_type, date, AVG(offer_price) AS cell FROM daily GROUP BY gen_type, date
            HAVING AVG(offer_price) IS NOT NULL),
types AS (SELECT gen_type, row_number() OVER (ORDER BY gen_type) AS position
          FROM (SELECT DISTINCT gen_type FROM cells))
SELECT gen_type, date, CAST(round_even(cell, 0) AS BIGINT) AS price, CAST(position AS INTEGER) AS position
FROM cells JOIN types USING (gen_type)"""

OFFER_PLANT_MATRIX = _DAILY_WITH + """
, cells AS (SELECT operator, gen_type, plant_code, unit_name, date, AVG(offer_price) AS cell
            FROM daily GROUP BY ALL),
means AS (SELECT *, row_number() OVER (ORDER BY m DESC NULLS LAST, operator, gen_type,
                                              plant_code, unit_name) AS position
          FROM (SELECT operator, gen_type, plant_code, unit_name, AVG(offer_price) AS m
                FROM daily GROUP BY operator, gen_type, plant_code, unit_name))
SELECT operator, gen_type, plant_code, unit_name, date, CAST(round_even(cell, 0) AS BIGINT) AS price,
       CAST(round_even(m, 0) AS BIGINT) AS period_mean, CAST(position AS INTEGER) AS position
FROM cells JOIN means USING (operator, gen_type, plant_code, unit_name)"""

OFFER_TOP_OPERATORS = _DAILY_WITH + """
SELECT operator, CAST(round_even(m, 0) AS BIGINT) AS mean_price, CAST(position AS INTEGER) AS position
FROM (SELECT operator, AVG(offer_price) AS m,
             row_number() OVER (ORDER BY AVG(offer_price) DESC NULLS LAST, operator) AS position
      FROM daily GROUP BY operator)
WHERE position <= 10"""

OFFER_PLANT_SERIES = _DAILY_WITH + """
, types AS (SELECT gen_type, row_number() OVER (ORDER BY gen_type) AS type_position
            FROM (SELECT DISTINCT gen_type FROM daily))
SELECT gen_type, CAST(type_position AS INTEGER) AS type_position, unit_name, date, offer_price
FROM daily JOIN types USING (gen_type)"""

_FACETS = """
, vals AS (
  SELECT DISTINCT 'operator' AS facet, operator AS value FROM src WHERE operator IS NOT NULL
  UNION SELECT DISTINCT 'gen_type', gen_type FROM src WHERE gen_type IS NOT NULL
  UNION SELECT DISTINCT 'unit_name', unit_name FROM src WHERE unit_name IS NOT NULL)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
FROM vals"""

OFFER_FACET_OPTIONS = _OFFER_WITH + """
, src AS (SELECT * FROM offers
          WHERE date BETWEEN (SELECT max(date) FROM offers) - 180 AND (SELECT max(date) FROM offers))
""" + _FACETS

OFFER_TABLE_PROFILE = _OFFER_WITH + """
SELECT COUNT(*) AS rows, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS days,
       COUNT(DISTINCT plant_code) AS plants,
       COUNT(*) FILTER (WHERE operator IS NULL) AS null_operator,
       COUNT(*) FILTER (WHERE unit_name IS NULL) AS null_unit_name,
       COUNT(*) FILTER (WHERE gen_type IS NULL) AS null_gen_type,
       COUNT(*) FILTER (WHERE offer_price IS NULL) AS null_offer_price
FROM offers"""

GENERATION_DAILY_TOTAL = _GEN_WITH + "SELECT date, SUM(actual) AS actual FROM generation GROUP BY date"

GENERATION_BY_TYPE = _GEN_WITH + """
SELECT date, gen_type, SUM(actual) AS actual,
       CAST(list_position(['Solar', 'Eolica', 'Hidraulica', 'Termica'], gen_type) AS INTEGER) AS position
FROM generation WHERE gen_type IN ('Solar', 'Eolica', 'Hidraulica', 'Termica') GROUP BY date, gen_type"""

GENERATION_TOP_OPERATORS = _GEN_WITH + """
, top AS (SELECT operator, row_number() OVER (ORDER BY SUM(actual) DESC NULLS LAST, operator) AS position
          FROM generation GROUP BY operator QUALIFY position <= 10)
SELECT date, operator, SUM(actual) AS actual, CAST(MIN(position) AS INTEGER) AS position
FROM generation JOIN top USING (operator) GROUP BY date, operator"""

DEVIATION_DAILY_TOTAL = _GEN_WITH + (
    "SELECT date, SUM(actual - scheduled) AS deviation FROM generation GROUP BY date"
)

DEVIATION_TOP_OPERATORS = _GEN_WITH + """
SELECT operator, deviation, CAST(position AS INTEGER) AS position FROM (
  SELECT operator, AVG(actual - scheduled) AS deviation,
         row_number() OVER (ORDER BY abs(AVG(actual - scheduled)) DESC NULLS LAST, operator) AS position
  FROM generation GROUP BY operator) WHERE position <= 10"""

DEVIATION_TOP_PLANTS = _GEN_WITH + """
SELECT plant_code, unit_name, deviation, abs(deviation) AS magnitude, CAST(position AS INTEGER) AS position
FROM (SELECT plant_code, unit_name, AVG(actual - scheduled) AS deviation,
             row_number() OVER (ORDER BY abs(AVG(actual - scheduled)) DESC NULLS LAST, plant_code, unit_name)
               AS position
      FROM generation WHERE plant_code IS NOT NULL AND unit_name IS NOT NULL GROUP BY plant_code, unit_name)
WHERE position <= 10"""

GENERATION_DEVIATION_ROWS = _GEN_WITH + """
SELECT date, plant_code, operator, actual, scheduled, actual - scheduled AS deviation,
       abs(actual - scheduled) AS magnitude FROM generation"""

GENERATION_FACET_OPTIONS = _GEN_WITH + ", src AS (SELECT * FROM generation)" + _FACETS

GENERATION_TABLE_PROFILE = _GEN_WITH + """
SELECT COUNT(*) AS rows, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT date) AS days,
       COUNT(DISTINCT plant_code) AS plants,
       COUNT(*) FILTER (WHERE unit_name IS NULL) AS null_unit_name,
       COUNT(*) FILTER (WHERE gen_type IS NULL) AS null_gen_type,
       COUNT(*) FILTER (WHERE operator = 'SIN OPERADOR') AS unmatched,
       COUNT(*) FILTER (WHERE scheduled = 0) AS zero_scheduled
FROM generation"""

MONTHLY_GENERATION_MIX = _GEN_WITH + """
, m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, gen_type, SUM(actual) AS actual
        FROM generation WHERE gen_type IS NOT NULL GROUP BY ALL)
SELECT month, gen_type, actual,
       CASE WHEN SUM(actual) OVER (PARTITION BY month) <> 0
            THEN actual / SUM(actual) OVER (PARTITION BY month) END AS share
FROM m"""

OPERATOR_GENERATION_SHARE = _GEN_WITH + """
, m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, operator, SUM(actual) AS actual
        FROM generation GROUP BY ALL)
SELECT month, operator, actual,
       CASE WHEN SUM(actual) OVER (PARTITION BY month) <> 0
            THEN actual / SUM(actual) OVER (PARTITION BY month) END AS share,
       CAST(row_number() OVER (PARTITION BY month ORDER BY actual DESC NULLS LAST, operator) AS INTEGER)
         AS position
FROM m"""

OFFER_VS_SPOT_DAILY = _with(_SPOT, _DIMS, _OFFERS) + """
, s AS (SELECT date, AVG(price) AS spot_mean FROM spot_prices GROUP BY date),
o AS (SELECT date, AVG(offer_price) AS offer_mean, COUNT(*) AS plants FROM offers
      WHERE offer_price IS NOT NULL GROUP BY date)
SELECT date, spot_mean, offer_mean, plants, offer_mean - spot_mean AS spread FROM s JOIN o USING (date)"""

GENERATION_WEIGHTED_OFFER = _with(_DIMS, _OFFERS, _GENERATION) + """
SELECT o.date, o.gen_type, SUM(o.offer_price * g.actual) / SUM(g.actual) AS weighted_price,
       SUM(g.actual) AS energy, COUNT(*) AS plants
FROM offers o JOIN generation g ON g.date = o.date AND g.plant_code = o.plant_code
WHERE o.offer_price IS NOT NULL AND g.actual > 0 AND o.gen_type IS NOT NULL
GROUP BY o.date, o.gen_type"""

PLANT_ACTIVITY_SUMMARY = _with(_DIMS, _OFFERS, _GENERATION) + """
, codes AS (SELECT plant_code FROM offers UNION SELECT plant_code FROM generation),
o AS (SELECT plant_code, COUNT(DISTINCT date) AS offer_days, MIN(date) AS first_offer, MAX(date) AS last_offer
      FROM offers WHERE offer_price IS NOT NULL GROUP BY plant_code),
g AS (SELECT plant_code, COUNT(DISTINCT date) AS generation_days, MIN(date) AS first_generation,
             MAX(date) AS last_generation, SUM(actual) AS total_actual FROM generation GROUP BY plant_code)
SELECT plant_code, COALESCE(offer_days, 0) AS offer_days, first_offer, last_offer,
       COALESCE(generation_days, 0) AS generation_days, first_generation, last_generation, total_actual
FROM codes LEFT JOIN o USING (plant_code) LEFT JOIN g USING (plant_code)
WHERE plant_code IS NOT NULL"""

OPERATOR_PORTFOLIO = _with(_DIMS, _OFFERS, _GENERATION) + """
, p AS (SELECT operator, COUNT(*) AS plants,
               COALESCE(list_sort(list(DISTINCT gen_type) FILTER (WHERE gen_type IS NOT NULL)), [])
          AS gen_types FROM plant_ops WHERE operator IS NOT NULL GROUP BY operator),
g AS (SELECT operator, SUM(actual) AS total_actual FROM generation GROUP BY operator),
o AS (SELECT operator, AVG(offer_price) AS mean_offer FROM offers GROUP BY operator)
SELECT operator, plants, gen_types, COALESCE(total_actual, 0) AS total_actual, mean_offer
FROM p LEFT JOIN g USING (operator) LEFT JOIN o USING (operator)"""

DEFAULT_DATE_RANGES = _with(_SPOT, _DIMS, _OFFERS, _GENERATION) + """
SELECT 'spot_prices' AS "table", MIN(date) AS first_date, MAX(date) AS last_date,
       MIN(date) AS default_start, MAX(date) AS default_end FROM spot_prices
UNION ALL
SELECT 'offers', MIN(date), MAX(date), MAX(date) - 180, MAX(date) FROM offers
UNION ALL
SELECT 'generation', MIN(date), MAX(date), MIN(date), MAX(date) FROM generation"""

BAD_VALUE_REPORT = f"""
WITH s AS (SELECT DISTINCT batch, seq, value, ts FROM spot_feed),
o AS (SELECT DISTINCT batch, seq, value, ts FROM offer_feed),
g AS (SELECT DISTINCT batch, seq, actual, scheduled, redispatched, date FROM generation_feed)
SELECT 'spot_feed' AS table_name, 'value' AS column_name, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE value IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE value IS NOT NULL AND {_num('value')} IS NULL) AS malformed FROM s
UNION ALL SELECT 'spot_feed', 'ts', COUNT(*), COUNT(*) FILTER (WHERE ts IS NULL),
       COUNT(*) FILTER (WHERE ts IS NOT NULL AND {_ts('ts')} IS NULL) FROM s
UNION ALL SELECT 'offer_feed', 'value', COUNT(*), COUNT(*) FILTER (WHERE value IS NULL),
       COUNT(*) FILTER (WHERE value IS NOT NULL AND {_num('value')} IS NULL) FROM o
UNION ALL SELECT 'offer_feed', 'ts', COUNT(*), COUNT(*) FILTER (WHERE ts IS NULL),
       COUNT(*) FILTER (WHERE ts IS NOT NULL AND {_ts('ts')} IS NULL) FROM o
UNION ALL SELECT 'generation_feed', 'actual', COUNT(*), COUNT(*) FILTER (WHERE actual IS NULL),
       COUNT(*) FILTER (WHERE actual IS NOT NULL AND {_num('actual')} IS NULL) FROM g
UNION ALL SELECT 'generation_feed', 'scheduled', COUNT(*), COUNT(*) FILTER (WHERE scheduled IS NULL),
       COUNT(*) FILTER (WHERE scheduled IS NOT NULL AND {_num('scheduled')} IS NULL) FROM g
UNION ALL SELECT 'generation_feed', 'redispatched', COUNT(*), COUNT(*) FILTER (WHERE redispatched IS NULL),
       COUNT(*) FILTER (WHERE redispatched IS NOT NULL AND {_num('redispatched')} IS NULL) FROM g
UNION ALL SELECT 'generation_feed', 'date', COUNT(*), COUNT(*) FILTER (WHERE date IS NULL),
       COUNT(*) FILTER (WHERE date IS NOT NULL AND {_ts('date', True)} IS NULL) FROM g"""

QUARANTINE_OFFER_RECORDS = f"""
WITH r AS (SELECT DISTINCT batch, seq, ts, plant_code, value FROM offer_feed),
bad AS (SELECT DISTINCT batch FROM offer_feed WHERE ts IS NOT NULL AND {_ts('ts')} IS NULL),
q AS (SELECT r.*, CASE WHEN {_ts('r.ts')} IS NULL THEN 'timestamp'
                      WHEN r.batch IN (SELECT batch FROM bad) THEN 'batch'
                      WHEN {_num('r.value')} IS NULL THEN 'value' END AS reason FROM r)
SELECT * FROM q WHERE reason IS NOT NULL"""

QUARANTINE_GENERATION_RECORDS = f"""
WITH r AS (SELECT DISTINCT batch, seq, date, plant_code, actual, scheduled, redispatched FROM generation_feed),
bad AS (SELECT DISTINCT batch FROM generation_feed WHERE date IS NOT NULL AND {_ts('date', True)} IS NULL),
q AS (SELECT r.*, CASE WHEN {_ts('r.date', True)} IS NULL THEN 'date'
                      WHEN r.batch IN (SELECT batch FROM bad) THEN 'batch'
                      WHEN (r.actual IS NOT NULL AND {_num('r.actual')} IS NULL)
                        OR (r.scheduled IS NOT NULL AND {_num('r.scheduled')} IS NULL)
                        OR (r.redispatched IS NOT NULL AND {_num('r.redispatched')} IS NULL) THEN 'value'
                 END AS reason FROM r)
SELECT * FROM q WHERE reason IS NOT NULL"""

REGISTRY_KEY_CONFLICTS = f"""
WITH k AS (SELECT *, {_name_key('name')} AS name_key FROM plant_registry),
g AS (SELECT name_key, COUNT(*) AS rows, arg_min(name, row_id) AS kept_name, arg_min(operator, row_id) AS kept_operator,
             list_sort(list(DISTINCT operator) FILTER (WHERE operator IS NOT NULL)) AS operators
      FROM k WHERE name_key IS NOT NULL GROUP BY name_key HAVING COUNT(*) >= 2)
SELECT name_key, rows, kept_name, kept_operator, operators, len(operators) > 1 AS conflict FROM g"""

PLANT_MASTER_CONFLICTS = """
SELECT plant_code, COUNT(*) AS rows, arg_min(unit_name, row_id) AS kept_name,
       arg_min(gen_type, row_id) AS kept_type, arg_min(commissioned, row_id) AS kept_commissioned,
       list_sort(list(DISTINCT unit_name) FILTER (WHERE unit_name IS NOT NULL)) AS names,
       COUNT(DISTINCT (COALESCE(unit_name, chr(0)), COALESCE(gen_type, chr(0)), COALESCE(commissioned, chr(0)))) > 1
         AS disagree
FROM plant_master WHERE plant_code IS NOT NULL GROUP BY plant_code HAVING COUNT(*) >= 2"""

PLANT_NAME_COLLISIONS = _with(_DIMS) + """
SELECT lookup_key, COUNT(*) AS plants, list_sort(list(plant_code)) AS plant_codes,
       list_sort(list(DISTINCT operator) FILTER (WHERE operator IS NOT NULL)) AS operators,
       lookup_key IN (SELECT name_key FROM opmap WHERE name_key IS NOT NULL) AS matched
FROM plant_ops WHERE lookup_key IS NOT NULL GROUP BY lookup_key HAVING COUNT(*) >= 2"""


SPOT_PRICE_VOLATILITY = _SPOT_WITH + """
, d AS (SELECT date, MAX(price) - MIN(price) AS spread FROM spot_prices GROUP BY date)
SELECT date, spread,
       AVG(spread) OVER (ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS rolling_spread,
       COUNT(spread) OVER (ORDER BY date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS rolling_days
FROM d"""

SCHEDULE_ACCURACY_MONTHLY = _GEN_WITH + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, operator, SUM(scheduled) AS scheduled,
       SUM(abs(actual - scheduled)) AS abs_deviation, COUNT(DISTINCT plant_code) AS plants,
       CASE WHEN SUM(scheduled) <> 0 THEN SUM(abs(actual - scheduled)) / SUM(scheduled) END AS relative_error
FROM generation GROUP BY ALL"""

REDISPATCH_IMPACT = _GEN_WITH + """
, moved AS (
  SELECT day AS date, plant_code, SUM(redispatched - scheduled) AS shift FROM gn_rec
  WHERE batch NOT IN (SELECT batch FROM gn_bad) AND scheduled IS NOT NULL AND redispatched IS NOT NULL
  GROUP BY day, plant_code)
SELECT m.date, p.gen_type, SUM(m.shift) AS redispatch_shift, SUM(abs(m.shift)) AS redispatch_moved,
       COUNT(*) AS plants
FROM moved m JOIN plant_ops p ON p.plant_code = m.plant_code
WHERE p.gen_type IS NOT NULL GROUP BY m.date, p.gen_type"""

OFFER_HOUR_COVERAGE = _with(_DIMS, _OFFERS) + f"""
SELECT d.date, d.plant_code,
       CAST(COUNT(DISTINCT CASE WHEN {_num('value')} IS NOT NULL THEN hour({_ts('ts')}) END) AS INTEGER) AS hours,
       any_value(d.offer_price) AS offer_price
FROM offer_feed JOIN of_daily d ON d.date = CAST({_ts('ts')} AS DATE) AND d.plant_code = offer_feed.plant_code
WHERE batch NOT IN (SELECT batch FROM of_bad) GROUP BY ALL"""

OPERATOR_OFFER_SPREAD = _OFFER_WITH + """
SELECT date, operator, MIN(offer_price) AS min_price, MAX(offer_price) AS max_price,
       MAX(offer_price) - MIN(offer_price) AS spread, COUNT(*) AS plants
FROM offers WHERE operator IS NOT NULL AND plant_code IS NOT NULL AND offer_price IS NOT NULL
GROUP BY date, operator"""


SPOT_DAILY_LABELS = _SPOT_WITH + """
, d AS (SELECT date, AVG(price) AS m, MIN(price) AS lo, MAX(price) AS hi FROM spot_prices GROUP BY date)
SELECT strftime(date, '%Y-%m-%d') AS date_label, format('{:,.2f}', m) AS mean_label,
       format('{:,.2f}', lo) AS min_label, format('{:,.2f}', hi) AS max_label
FROM d"""

_MONTH_OF_BATCH = "CAST(strptime(regexp_extract(batch, '/([0-9]{4}-[0-9]{2})/', 1) || '-01', '%Y-%m-%d') AS DATE)"

_FILE_STATUS = f"""
recs AS (
  SELECT 'spot' AS feed, batch, seq,
         MAX(CASE WHEN ts IS NOT NULL AND {_ts('ts')} IS NULL THEN 1 ELSE 0 END) AS bad
  FROM spot_feed GROUP BY batch, seq
  UNION ALL
  SELECT 'offers', batch, seq, MAX(CASE WHEN ts IS NOT NULL AND {_ts('ts')} IS NULL THEN 1 ELSE 0 END)
  FROM offer_feed GROUP BY batch, seq
  UNION ALL
  SELECT 'generation', batch, seq,
         MAX(CASE WHEN date IS NOT NULL AND {_ts('date', True)} IS NULL THEN 1 ELSE 0 END)
  FROM generation_feed GROUP BY batch, seq),
st AS (SELECT feed, batch, {_MONTH_OF_BATCH} AS month, COUNT(*) AS records, CAST(SUM(bad) AS BIGINT) AS bad_times
       FROM recs GROUP BY feed, batch)"""

BATCH_LOAD_STATUS = _with(_FILE_STATUS, """
cal AS (SELECT feed, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
        FROM st GROUP BY feed)""") + """
SELECT feed, batch, month, records, bad_times, bad_times = 0 AS usable FROM st
UNION ALL
SELECT feed, NULL, month, 0, 0, false FROM cal
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.feed = cal.feed AND st.month = cal.month)"""

MONTH_LOAD_PLAN = _with(_FILE_STATUS, """
loads AS (
  SELECT feed, CAST(unnest(generate_series(first_load, (SELECT max(month) FROM st), INTERVAL 1 MONTH)) AS DATE) AS first_day
  FROM (VALUES ('spot', DATE '2020-01-01'), ('offers', DATE '2024-01-01'), ('generation', DATE '2020-01-01')) f(feed, first_load))""") + """
SELECT feed, first_day, last_day(first_day) AS last_day, COUNT(batch) AS files,
       COUNT(*) FILTER (bad_times > 0) AS unusable, CAST(COALESCE(SUM(records), 0) AS BIGINT) AS records,
       COUNT(batch) = 0 OR COUNT(*) FILTER (bad_times > 0) > 0 AS fetch
FROM loads LEFT JOIN (SELECT feed, month AS first_day, batch, records, bad_times FROM st) USING (feed, first_day)
GROUP BY feed, first_day"""

OFFER_PRICE_CHANGES = _OFFER_WITH + """
SELECT plant_code, date, offer_price, previous_date, previous_price,
       CASE WHEN previous_price <> 0 THEN (offer_price - previous_price) / abs(previous_price) END AS change
FROM (SELECT plant_code, date, offer_price, lag(date) OVER w AS previous_date, lag(offer_price) OVER w AS previous_price
      FROM offers WHERE plant_code IS NOT NULL AND offer_price IS NOT NULL
      WINDOW w AS (PARTITION BY plant_code ORDER BY date))
WHERE abs(offer_price - previous_price) > 0.2 * abs(previous_price)"""

EXPORT_PLANTS_CSV = _with(_DIMS) + """
SELECT NULLIF(plant_code, '') AS plant_code, NULLIF(unit_name, '') AS unit_name,
       NULLIF(gen_type, '') AS gen_type, commissioned FROM plants"""

EXPORT_OPERATOR_MAP_CSV = _with(_DIMS) + """
SELECT NULLIF(name, '') AS name, NULLIF(name_key, '') AS name_key, NULLIF(operator, '') AS operator,
       NULLIF(status, '') AS status, NULLIF(department, '') AS department,
       NULLIF(municipality, '') AS municipality FROM opmap"""

_BOOK_CELLS = ["date", *[f"h{h:02d}" for h in range(24)], "version"]

WORKBOOK_ROUND_TRIP = (
    "WITH b AS (SELECT DISTINCT book, sheet_row, "
    + ", ".join(f"NULLIF({c}, '') AS {c}" for c in _BOOK_CELLS)
    + " FROM spot_books)\nSELECT * FROM b WHERE COALESCE("
    + ", ".join(_BOOK_CELLS)
    + ") IS NOT NULL"
)

JSON_BATCH_ROUND_TRIP = "SELECT DISTINCT batch, seq, ts, plant_code, value FROM offer_feed"

BUILD_MARKET_TABLES = _with(_SPOT, _HISTORY, _DIMS, _OFFERS, _GENERATION) + """
SELECT 'plants' AS "table", COUNT(*) AS rows FROM plants
UNION ALL SELECT 'operator_map', COUNT(*) FROM opmap
UNION ALL SELECT 'plant_operators', COUNT(*) FROM plant_ops
UNION ALL SELECT 'spot_prices', COUNT(*) FROM spot_prices
UNION ALL SELECT 'spot_history', COUNT(*) FROM spot_history
UNION ALL SELECT 'offers', COUNT(*) FROM offers
UNION ALL SELECT 'generation', COUNT(*) FROM generation
UNION ALL SELECT 'unmatched_offer_plants', COUNT(*) FROM (
  SELECT DISTINCT plant_code, unit_name, gen_type FROM offers WHERE operator IS NULL OR operator = 'SIN OPERADOR')
UNION ALL SELECT 'unmatched_generation_plants', COUNT(*) FROM (
  SELECT DISTINCT plant_code, unit_name, gen_type FROM generation WHERE operator IS NULL OR operator = 'SIN OPERADOR')"""


# Query name to reference SQL, for the queries above.
REFERENCE_SQL: dict[str, str] = {
    "build_spot_prices": BUILD_SPOT_PRICES,
    "build_spot_history": BUILD_SPOT_HISTORY,
    "merge_spot_sources": MERGE_SPOT_SOURCES,
    "unpivot_spot_books": UNPIVOT_SPOT_BOOKS,
    "build_plants": BUILD_PLANTS,
    "build_operator_map": BUILD_OPERATOR_MAP,
    "resolve_plant_operators": RESOLVE_PLANT_OPERATORS,
    "suggest_plant_operators": SUGGEST_PLANT_OPERATORS,
    "normalize_plant_names": NORMALIZE_PLANT_NAMES,
    "build_offers": BUILD_OFFERS,
    "build_generation": BUILD_GENERATION,
    "audit_unmatched_offer_plants": AUDIT_UNMATCHED_OFFER_PLANTS,
    "audit_unmatched_generation_plants": AUDIT_UNMATCHED_GENERATION_PLANTS,
    "spot_period_summary": SPOT_PERIOD_SUMMARY,
    "spot_daily_stats": SPOT_DAILY_STATS,
    "spot_monthly_distribution": SPOT_MONTHLY_DISTRIBUTION,
    "spot_hour_of_day_profile": SPOT_HOUR_OF_DAY_PROFILE,
    "spot_hourly_matrix": SPOT_HOURLY_MATRIX,
    "spot_hour_coverage": SPOT_HOUR_COVERAGE,
    "spot_version_audit": SPOT_VERSION_AUDIT,
    "late_correction_report": LATE_CORRECTION_REPORT,
    "spot_table_profile": SPOT_TABLE_PROFILE,
    "offer_daily_by_plant": OFFER_DAILY_BY_PLANT,
    "offer_daily_by_plant_clean": OFFER_DAILY_BY_PLANT_CLEAN,
    "offer_outliers": OFFER_OUTLIERS,
    "offer_operator_matrix": OFFER_OPERATOR_MATRIX,
    "offer_type_matrix": OFFER_TYPE_MATRIX,
    "offer_plant_matrix": OFFER_PLANT_MATRIX,
    "offer_top_operators": OFFER_TOP_OPERATORS,
    "offer_plant_series": OFFER_PLANT_SERIES,
    "offer_facet_options": OFFER_FACET_OPTIONS,
    "offer_table_profile": OFFER_TABLE_PROFILE,
    "generation_daily_total": GENERATION_DAILY_TOTAL,
    "generation_by_type": GENERATION_BY_TYPE,
    "generation_top_operators": GENERATION_TOP_OPERATORS,
    "deviation_daily_total": DEVIATION_DAILY_TOTAL,
    "deviation_top_operators": DEVIATION_TOP_OPERATORS,
    "deviation_top_plants": DEVIATION_TOP_PLANTS,
    "generation_deviation_rows": GENERATION_DEVIATION_ROWS,
    "generation_facet_options": GENERATION_FACET_OPTIONS,
    "generation_table_profile": GENERATION_TABLE_PROFILE,
    "monthly_generation_mix": MONTHLY_GENERATION_MIX,
    "operator_generation_share": OPERATOR_GENERATION_SHARE,
    "offer_vs_spot_daily": OFFER_VS_SPOT_DAILY,
    "generation_weighted_offer": GENERATION_WEIGHTED_OFFER,
    "plant_activity_summary": PLANT_ACTIVITY_SUMMARY,
    "operator_portfolio": OPERATOR_PORTFOLIO,
    "default_date_ranges": DEFAULT_DATE_RANGES,
    "registry_key_conflicts": REGISTRY_KEY_CONFLICTS,
    "plant_master_conflicts": PLANT_MASTER_CONFLICTS,
    "plant_name_collisions": PLANT_NAME_COLLISIONS,
    "spot_price_volatility": SPOT_PRICE_VOLATILITY,
    "schedule_accuracy_monthly": SCHEDULE_ACCURACY_MONTHLY,
    "redispatch_impact": REDISPATCH_IMPACT,
    "offer_hour_coverage": OFFER_HOUR_COVERAGE,
    "operator_offer_spread": OPERATOR_OFFER_SPREAD,
    "spot_daily_labels": SPOT_DAILY_LABELS,
    "offer_price_changes": OFFER_PRICE_CHANGES,
    "upsert_spot_prices": BUILD_SPOT_PRICES,
    "upsert_offers": BUILD_OFFERS,
    "upsert_generation": BUILD_GENERATION,
}
