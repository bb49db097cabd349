"""Plain SQL statements of what the jobs compute, for checking them with DuckDB.

Each statement reads the raw tables as views named after them
(``roll_rows``, ``ledger_lines``, ...) and restates a job's result
independently of the Spark plans: field positions are written out from the
record layouts' published positions, not taken from the layout tables the
decoder uses. ``statement(name)`` returns the full SQL of a job.
"""

from __future__ import annotations

from taxlot.functions.landuse import MINOR_RULES

# -- small SQL builders ---------------------------------------------------------


def _digits_decimal(x: str, scale: int) -> str:
    unit = "0.01" if scale == 2 else "0.0001"
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '[0-9]+') "
        f"THEN CAST(CAST(trim({x}) AS DECIMAL(18,0)) * {unit} AS DECIMAL(18,{scale})) END"
    )


def _field(start: int, width: int, kind: str) -> str:
    raw = f"substring(record, {start}, {width})"
    if kind == "text":
        return raw
    return _digits_decimal(raw, 2 if kind == "dec2" else 4)


def _runs(runs: list[tuple[int, int, str, list[str]]]) -> str:
    cols = []
    for start, width, kind, names in runs:
        for i, name in enumerate(names):
            cols.append(f"{_field(start + i * width, width, kind)} AS {name}")
    return ",\n  ".join(cols)


def _ascii_int(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[0-9]+') THEN try_cast(trim({x}) AS BIGINT) END"


def _norm(x: str) -> str:
    return f"regexp_replace(trim(upper({x})), ' {{2,}}', ' ', 'g')"


def major_case(code: str) -> str:
    """CASE expression of the major category of a use-code text."""
    v = f"(CASE WHEN regexp_full_match(trim({code}), '[0-9]+') THEN try_cast(trim({code}) AS INTEGER) END)"
    ranges = [
        (0, 99, "Vacant"), (100, 199, "SFR"), (200, 299, "Government"), (300, 349, "SFR"),
        (350, 399, "Multi-Family"), (400, 699, "Hotel/Motel/Resort"), (700, 799, "Multi-Family"),
        (800, 899, "SFR"), (900, 999, "Industrial"), (1000, 1899, "Commercial"), (1900, 1999, "Other"),
        (2000, 2099, "Commercial"), (2100, 2199, "Medical"), (2200, 2599, "Other"), (2600, 2699, "Parking"),
        (2700, 2999, "Other"), (3000, 3799, "Industrial"), (4000, 4999, "Agricultural"),
        (5000, 6999, "Government"), (7000, 8499, "Other"), (8500, 8599, "Multi-Family"),
        (8600, 8799, "SFR"), (8800, 8899, "Other"), (8900, 8999, "TBD"), (9000, 9299, "Other"),
        (9300, 9999, "Government"),
    ]
    whens = " ".join(f"WHEN {v} BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in ranges)
    return f"(CASE {whens} END)"


def minor_case(code: str) -> str:
    """CASE expression of the detailed land-use label of a use-code text."""
    v = f"(CASE WHEN regexp_full_match(trim({code}), '[0-9]+') THEN try_cast(trim({code}) AS INTEGER) END)"
    whens = " ".join(
        f"WHEN {v} BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in MINOR_RULES
    )
    return f"(CASE {whens} ELSE 'N/A' END)"


def _flag(expected: str, observed: str) -> str:
    return (
        f"CASE WHEN {expected} IS NOT NULL AND {observed} IS NOT NULL AND {observed} <> 0 "
        f"AND abs({expected} - {observed}) * 100 > 10 * abs({observed}) THEN 'N' ELSE 'Y' END"
    )


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / {den} END"


# -- shared steps (CTE bodies), in dependency order ----------------------------

_ITEM = "CASE WHEN regexp_full_match(ITEM, '[0-9]{1,2}') THEN lpad(ITEM, 3, '0') ELSE ITEM END"

CLEAN_ROLL = f"""
SELECT RECORD_TYPE AS record_type, lpad(BOOK, 3, '0') AS book, lpad(MAP, 2, '0') AS map, {_ITEM} AS item,
  PROPERTY_STATUS AS property_status, lpad(PROPERTY_USE_CODE, 4, '0') AS property_use_code,
  TAX_AREA_CODE AS tax_area_code, EXEMPTION_CODE AS exemption_code, SITUS_STREET_NUMBER AS situs_street_number,
  SITUS_STREET_DIRECTION AS situs_street_direction, SITUS_STREET_NAME AS situs_street_name,
  SITUS_STREET_TYPE AS situs_street_type, SITUS_CITY AS situs_city, substring(SITUS_ZIP, 1, 5) AS situs_zip,
  OWNERS_NAME AS owners_name, OWNERS_DEED_DATE AS owners_deed_date,
  OWNERS_ADDRESS_1ST_LINE AS owners_address_1st_line, OWNERS_CITY AS owners_city, OWNERS_STATE AS owners_state,
  OWNERS_ZIP_CODE AS owners_zip_code, LPV_ASSESSED_VALUE AS lpv_assessed_value,
  LAND_FULL_CASH_VALUE AS land_full_cash_value, LAND_ASSESSED_VALUE AS land_assessed_value,
  IMP_FULL_CASH_VALUE AS imp_full_cash_value, IMP_ASSESSED_VALUE AS imp_assessed_value, ACRES AS acres,
  LAND_1ST AS land_1st, LAND_RATIO_1ST AS land_ratio_1st, NEIGHBORHOOD_CODE AS neighborhood_code,
  SUBDIVISION_NAME AS subdivision_name,
  substring(lpad(PROPERTY_USE_CODE, 4, '0'), 1, 2) AS property_use_code_major,
  lpad(BOOK, 3, '0') || lpad(MAP, 2, '0') || ({_ITEM}) AS parcel_no,
  try_cast(ACRES AS DOUBLE) / 43560 / 1000 AS acres_clean
FROM roll_rows
WHERE try_cast(RECORD_TYPE AS DECIMAL(38,10)) = 100 AND PROPERTY_USE_CODE IS NOT NULL
"""

LEDGER_PIECES = r"""
SELECT substring(v, i * 550 + 1, 550) AS record
FROM (SELECT v, unnest(range(0, CAST(ceil(length(v) / 550.0) AS BIGINT))) AS i
      FROM (SELECT regexp_replace(value, '[\r\n]', '', 'g') AS v FROM ledger_lines))
"""

LEDGER_RECORDS = """
SELECT record, substring(record, 12, 2) AS rec_type, CAST(length(record) AS INTEGER) AS record_length
FROM ledger_pieces
"""

_KEYS = [(1, 8, "text", ["tax_ext_parcel_book_map_item"]), (9, 1, "text", ["item_split"]),
         (10, 2, "text", ["tax_ext_rec_seq_num"]), (12, 2, "text", ["tax_ext_rec_type"]),
         (14, 6, "text", ["area_code"]), (78, 12, "text", ["primary_net_assessed_value"])]

LEDGER_2M = f"""
SELECT record,
  {_runs(_KEYS + [
    (90, 10, "dec2", ["state_tax", "county_tax", "jr_college_tax", "school_tax", "city_tax"]),
    (150, 10, "dec2", ["flood_tax", "cawcd_tax", "bond_tax", "other_tax", "fire_dist_tax", "library_tax",
                       "health_tax", "elem_sec_tax", "hs_sec_tax"]),
    (288, 6, "dec4", ["state_rate", "county_rate", "school_rate", "jr_college_rate", "city_rate"]),
    (325, 6, "dec4", ["flood_rate", "cawcd_rate", "bond_rate", "other_rate", "fire_dist_rate", "library_rate",
                      "health_rate", "elem_sec_rate", "hs_sec_rate"]),
    (461, 10, "dec4", ["elem_state_aid_amt"]),
    (471, 9, "dec4", ["hs_state_aid_amt", "addnl_elem_state_aid_amt", "addnl_hs_state_aid_amt"]),
  ])}
FROM ledger_records WHERE rec_type = '2M'
"""

LEDGER_2P = f"""
SELECT record,
  {_runs(_KEYS + [
    (90, 10, "dec2", ["state_tax", "county_tax", "jr_college_tax", "school_tax", "city_tax"]),
    (160, 10, "dec2", ["cawcd_tax", "bond_tax", "other_tax", "fire_dist_tax", "library_tax", "health_tax",
                       "elem_sec_tax", "hs_sec_tax"]),
    (288, 6, "dec4", ["state_rate", "county_rate", "school_rate", "jr_college_rate", "city_rate"]),
    (331, 6, "dec4", ["cawcd_rate", "bond_rate", "other_rate", "fire_dist_rate", "library_rate", "health_rate",
                      "elem_sec_rate", "hs_sec_rate"]),
    (451, 10, "dec4", ["elem_state_aid_amt", "addnl_elem_state_aid_amt", "hs_state_aid_amt",
                       "addnl_hs_state_aid_amt"]),
  ])}
FROM ledger_records WHERE rec_type = '2P'
"""


def _consecutive(widths: list[int], names: list[str], kinds: dict[str, str]) -> list[tuple[int, int, str, list[str]]]:
    out, pos = [], 1
    for w, n in zip(widths, names):
        out.append((pos, w, kinds.get(n, "text"), [n]))
        pos += w
    return out


_2S_NAMES = ["tax_ext_parcel_book_map_item", "item_split", "tax_ext_rec_seq_num", "tax_ext_rec_type", "area_code",
             "assr_exempt_code", "filler_1", "assessed_value", "assr_value_type", "filler_2",
             "net_assessed_value", "filler_3", "spec_dist_tax", "spec_dist_half_tax", "spec_dist_state_aid",
             "fund_x_eaf", "filler_4", "spec_dist_tax_rate", "filler_5", "res_num", "res_reason",
             "res_disapproval", "res_phase_num_old", "res_phase_num", "filler_6", "filler_7"]
_2S_WIDTHS = [8, 1, 2, 2, 6, 1, 13, 12, 1, 23, 12, 40, 10, 10, 10, 9, 111, 8, 184, 5, 2, 2, 2, 4, 4, 60]
_2S_KINDS = {"spec_dist_tax": "dec2", "spec_dist_half_tax": "dec2", "spec_dist_state_aid": "dec2",
             "fund_x_eaf": "dec2", "spec_dist_tax_rate": "dec4"}

LEDGER_2S = f"""
SELECT record,
  {_runs(_consecutive(_2S_WIDTHS, _2S_NAMES, _2S_KINDS))}
FROM ledger_records WHERE rec_type = '2S'
"""

_AMOUNT = r"try_cast(replace(replace(NULLIF(regexp_extract(body, '\$[0-9]+(,[0-9]+)*\.[0-9]+'), ''), '$', ''), ',', '') AS DECIMAL(18,2))"

OUTCOMES = f"""
SELECT *, CASE WHEN amount IS NULL THEN coalesce(error, 'no amount') END AS failure
FROM (SELECT DISTINCT fetch_id, run, zip_batch, parcel_no, fetched_at, http_status, error,
        CASE WHEN error IS NULL THEN {_AMOUNT} END AS amount
      FROM fetched_pages)
"""


def _latest(run: str) -> str:
    return f"""
SELECT parcel_no, amount, failure FROM outcomes WHERE run = '{run}'
QUALIFY row_number() OVER (PARTITION BY parcel_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


_AMOUNT_COLS = ("parcel_no, situs_zip, owners_name, property_use_code_major, property_use_code, acres_clean, "
                "tax_2023, fetch_error, tax_per_acre")

COLLECTED = """
SELECT c.parcel_no, c.situs_zip, c.owners_name, c.property_use_code_major, c.property_use_code, c.acres_clean,
  l.amount AS tax_2023, CASE WHEN l.amount IS NULL THEN coalesce(l.failure, 'no response') END AS fetch_error
FROM clean_roll c LEFT JOIN latest_collect l ON c.parcel_no = l.parcel_no
"""

CONSOLIDATED = f"""
SELECT *, {_ratio('tax_2023', 'acres_clean')} AS tax_per_acre FROM collected
"""

BACKFILLED = f"""
SELECT parcel_no, situs_zip, owners_name, property_use_code_major, property_use_code, acres_clean, tax_2023,
  fetch_error, {_ratio('tax_2023', 'acres_clean')} AS tax_per_acre
FROM (
  SELECT parcel_no, situs_zip, owners_name, property_use_code_major, property_use_code, acres_clean, tax_2023,
    fetch_error FROM consolidated WHERE tax_2023 IS NOT NULL
  UNION ALL
  SELECT n.parcel_no, n.situs_zip, n.owners_name, n.property_use_code_major, n.property_use_code, n.acres_clean,
    CASE WHEN b.parcel_no IS NOT NULL THEN b.amount ELSE n.tax_2023 END,
    CASE WHEN b.parcel_no IS NOT NULL THEN b.failure ELSE n.fetch_error END
  FROM consolidated n LEFT JOIN latest_backfill b ON n.parcel_no = b.parcel_no
  WHERE NOT EXISTS (SELECT 1 FROM consolidated v WHERE v.parcel_no = n.parcel_no AND v.tax_2023 IS NOT NULL)
)
"""

_LEVIES = ["state", "county", "jr_college", "school", "city", "flood", "cawcd", "bond", "other", "fire_dist",
           "library", "health", "elem_sec", "hs_sec"]
_AIDS = ["elem_state_aid_amt", "hs_state_aid_amt", "addnl_elem_state_aid_amt", "addnl_hs_state_aid_amt"]
_TOTALS = [f"{x}_tax" for x in _LEVIES] + ["spec_dist_tax"] + _AIDS + ["spec_dist_state_aid"]


def _totals_m(key: str) -> str:
    sums = ", ".join(
        [f"CAST(sum({x}_tax) AS DECIMAL(28,2)) AS {x}_tax" for x in _LEVIES]
        + [f"CAST(sum({a}) AS DECIMAL(28,4)) AS {a}" for a in _AIDS]
    )
    return f"SELECT {key} AS k, count(*) AS records_2m, {sums} FROM ledger_2m GROUP BY 1"


def _totals_s(key: str) -> str:
    return (f"SELECT {key} AS k, count(*) AS records_2s, CAST(sum(spec_dist_tax) AS DECIMAL(28,2)) AS spec_dist_tax, "
            f"CAST(sum(spec_dist_state_aid) AS DECIMAL(28,4)) AS spec_dist_state_aid FROM ledger_2s GROUP BY 1")


_KEY8 = "tax_ext_parcel_book_map_item"
_KEY9 = "tax_ext_parcel_book_map_item || replace(item_split, ' ', '')"


def _net(zero: bool) -> str:
    levies = [f"tm.{x}_tax" for x in _LEVIES] + ["ts.spec_dist_tax"]
    aids = [f"tm.{a}" for a in _AIDS] + ["ts.spec_dist_state_aid"]
    if zero:
        add = " + ".join(f"coalesce({c}, 0)" for c in levies)
        sub = " + ".join(f"coalesce({c}, 0)" for c in aids)
        add = f"CASE WHEN tm.k IS NOT NULL THEN {add} END"
        sub = f"CASE WHEN tm.k IS NOT NULL THEN {sub} END"
    else:
        add, sub = " + ".join(levies), " + ".join(aids)
    return (f"CAST({add} AS DECIMAL(38,2)) AS tax_additions, CAST({sub} AS DECIMAL(38,4)) AS tax_subtractions, "
            f"CAST(({add}) - ({sub}) AS DECIMAL(38,4)) AS treasurer_tax")


def _reconciled(zero: bool) -> str:
    cols = ", ".join(
        [f"b.{c}" for c in _AMOUNT_COLS.split(", ")]
        + [f"tm.{x}_tax" for x in _LEVIES] + ["ts.spec_dist_tax"] + [f"tm.{a}" for a in _AIDS]
        + ["ts.spec_dist_state_aid"]
    )
    return f"""
SELECT *, {_flag('treasurer_tax', 'tax_2023')} AS treasurer_verified FROM (
  SELECT {cols}, {_net(zero)}
  FROM backfilled b LEFT JOIN totals_m tm ON b.parcel_no = tm.k LEFT JOIN totals_s ts ON b.parcel_no = ts.k)
"""


_VERIFIED_REST = ", ".join(_TOTALS + ["tax_additions", "tax_subtractions", "treasurer_tax"])

VERIFIED = f"""
SELECT r.parcel_no, r.situs_zip, r.owners_name, r.property_use_code_major, r.property_use_code, r.acres_clean,
  CASE WHEN r.hit THEN r.new_amount ELSE r.tax_2023 END AS tax_2023,
  CASE WHEN r.hit THEN NULL WHEN r.treasurer_verified = 'N' THEN coalesce(r.new_failure, 'no response')
       ELSE r.fetch_error END AS fetch_error,
  CASE WHEN r.hit THEN {_ratio('r.new_amount', 'r.acres_clean')} ELSE r.tax_per_acre END AS tax_per_acre,
  {", ".join('r.' + c for c in _VERIFIED_REST.split(", "))},
  CASE WHEN r.hit THEN {_flag('r.treasurer_tax', 'r.new_amount')} ELSE r.treasurer_verified END
    AS treasurer_verified,
  r.treasurer_verified AS treasurer_verified_first
FROM (SELECT r.*, l.amount AS new_amount, l.failure AS new_failure,
        coalesce(r.treasurer_verified = 'N' AND l.amount IS NOT NULL, FALSE) AS hit
      FROM reconciled r LEFT JOIN latest_reverify l
        ON r.parcel_no = l.parcel_no AND r.treasurer_verified = 'N') r
"""

ATTRS = "SELECT APN AS parcel_no, PUC, City, ZipCode FROM parcel_shapes"

CATEGORIZED = f"""
SELECT * REPLACE ({"CASE WHEN major_category = 'TBD' THEN 'Other' ELSE major_category END"} AS major_category)
FROM (
  SELECT * EXCLUDE (new_code, r_city, a_city) REPLACE (new_code AS property_use_code),
    coalesce(a_city, r_city) AS city, {minor_case('new_code')} AS minor_category,
    {major_case('new_code')} AS major_category
  FROM (
    SELECT v.*, r.land_1st || '.' || r.land_ratio_1st AS legal_class, r.situs_city AS r_city, a.City AS a_city,
      CASE WHEN a.PUC IS NOT NULL AND a.PUC <> v.property_use_code THEN a.PUC ELSE v.property_use_code END
        AS new_code
    FROM verified v JOIN clean_roll r ON v.parcel_no = r.parcel_no LEFT JOIN attrs a ON v.parcel_no = a.parcel_no
    WHERE trim(v.situs_zip) IN (SELECT trim(zip) FROM zip_codes)))
WHERE major_category IS NOT NULL AND major_category NOT IN ('Government', 'Agricultural')
"""

FINAL = """
SELECT c.*, t.TRACTCE FROM categorized c
LEFT JOIN (SELECT apn, min(TRACTCE) AS TRACTCE FROM tract_crosswalk GROUP BY apn HAVING count(*) = 1) t
  ON c.parcel_no = t.apn
"""

FINAL_DISTINCT_TRACTS = """
SELECT c.*, t.TRACTCE FROM categorized c
LEFT JOIN (SELECT apn, min(TRACTCE) AS TRACTCE FROM (SELECT DISTINCT apn, TRACTCE FROM tract_crosswalk)
           GROUP BY apn HAVING count(*) = 1) t
  ON c.parcel_no = t.apn
"""

STEPS: dict[str, str] = {
    "clean_roll": CLEAN_ROLL,
    "ledger_pieces": LEDGER_PIECES,
    "ledger_records": LEDGER_RECORDS,
    "ledger_2m": LEDGER_2M,
    "ledger_2s": LEDGER_2S,
    "ledger_2p": LEDGER_2P,
    "outcomes": OUTCOMES,
    "latest_collect": _latest("collect"),
    "latest_backfill": _latest("backfill"),
    "latest_reverify": _latest("reverify"),
    "collected": COLLECTED,
    "consolidated": CONSOLIDATED,
    "backfilled": BACKFILLED,
    "totals_m": _totals_m(_KEY8),
    "totals_s": _totals_s(_KEY8),
    "reconciled": _reconciled(False),
    "verified": VERIFIED,
    "attrs": ATTRS,
    "categorized": CATEGORIZED,
    "final": FINAL,
}
_ORDER = list(STEPS)


def with_steps(query: str, needs: list[str], overrides: dict[str, str] | None = None) -> str:
    """``query`` preceded by the steps it needs (and the steps those need), in order."""
    deps = {
        "ledger_records": ["ledger_pieces"], "ledger_2m": ["ledger_records"], "ledger_2s": ["ledger_records"],
        "ledger_2p": ["ledger_records"], "latest_collect": ["outcomes"], "latest_backfill": ["outcomes"],
        "latest_reverify": ["outcomes"], "collected": ["clean_roll", "latest_collect"],
        "consolidated": ["collected"], "backfilled": ["consolidated", "latest_backfill"],
        "totals_m": ["ledger_2m"], "totals_s": ["ledger_2s"],
        "reconciled": ["backfilled", "totals_m", "totals_s"], "verified": ["reconciled", "latest_reverify"],
        "categorized": ["verified", "clean_roll", "attrs"], "final": ["categorized"],
    }
    wanted: set[str] = set()

    def add(n: str) -> None:
        if n in wanted:
            return
        wanted.add(n)
        for d in deps.get(n, []):
            add(d)

    for n in needs:
        add(n)
    steps = dict(STEPS)
    steps.update(overrides or {})
    ctes = ",\n".join(f"{n} AS ({steps[n]})" for n in _ORDER if n in wanted)
    if query.lstrip().startswith(","):
        # the query adds steps of its own after the shared ones
        return f"WITH {ctes}\n{query.lstrip()}"
    return f"WITH {ctes}\n{query}" if ctes else query


# -- one statement per job --------------------------------------------------------

_CLEAN_VIEW = (
    "record_type, book, map, item, property_status, property_use_code, tax_area_code, exemption_code, "
    "situs_street_number, situs_street_direction, situs_street_name, situs_street_type, situs_city, situs_zip, "
    "owners_name, owners_deed_date, owners_address_1st_line, owners_city, owners_state, owners_zip_code, "
    "lpv_assessed_value, land_full_cash_value, land_assessed_value, imp_full_cash_value, imp_assessed_value, "
    "acres, land_1st, land_ratio_1st, neighborhood_code, subdivision_name, property_use_code_major, parcel_no, "
    "acres_clean"
)
def _roll_columns() -> str:
    from taxlot.plans.roll import ROLL_COLUMNS

    return ", ".join(ROLL_COLUMNS)


_IS_PARCEL = "coalesce(try_cast(RECORD_TYPE AS DECIMAL(38,10)) = 100, FALSE)"


def _by_group(group_sql: str, name: str, source: str = "final") -> str:
    return f"""
SELECT {name}, count(DISTINCT parcel_no) AS parcels, CAST(sum(tax_2023) AS DECIMAL(38,2)) AS total_tax,
  sum(acres_clean) AS total_acres, CAST(sum(tax_2023) AS DOUBLE) / sum(acres_clean) AS tax_per_acre
FROM (SELECT DISTINCT parcel_no, {group_sql} AS {name}, tax_2023, acres_clean FROM {source})
WHERE {name} IS NOT NULL AND tax_2023 IS NOT NULL AND acres_clean > 0
GROUP BY {name}
"""


def _levy_sum(prefix: str = "") -> str:
    return " + ".join(f"coalesce({prefix}{x}_tax, 0)" for x in _LEVIES)


def _levy_any() -> str:
    return " OR ".join(f"{x}_tax IS NOT NULL" for x in _LEVIES)


_FINISHED = """
SELECT DISTINCT CASE WHEN v = 'None' THEN NULL WHEN v = 'N' THEN 'N/A' ELSE v END AS situs_zip
FROM (SELECT substring(dir_name, 9) AS v FROM finished_zips WHERE starts_with(dir_name, 'results='))
"""

_DECIMALS_2M = [f"{x}_tax" for x in _LEVIES] + [
    f"{x}_rate" for x in ["state", "county", "school", "jr_college", "city", "flood", "cawcd", "bond", "other",
                          "fire_dist", "library", "health", "elem_sec", "hs_sec"]
] + _AIDS
_LEVIES_2P = [x for x in _LEVIES if x != "flood"]
_DECIMALS_2P = [f"{x}_tax" for x in _LEVIES_2P] + [f"{x}_rate" for x in _LEVIES_2P] + _AIDS
_DECIMALS_2S = ["spec_dist_tax", "spec_dist_half_tax", "spec_dist_state_aid", "fund_x_eaf", "spec_dist_tax_rate"]


def _any_null(cols: list[str]) -> str:
    return "(" + " OR ".join(f"{c} IS NULL" for c in cols) + ")"


INGEST_ASSESSOR_ROLL_SQL = with_steps(f"SELECT {_CLEAN_VIEW} FROM clean_roll", ["clean_roll"])
QUARANTINE_ROLL_ROWS_SQL = f"""
SELECT CASE WHEN NOT {_IS_PARCEL} THEN 'record_type' ELSE 'missing_use_code' END AS reason,
  shard, RECORD_TYPE, BOOK, MAP, ITEM, PROPERTY_USE_CODE, OWNERS_NAME
FROM roll_rows WHERE NOT {_IS_PARCEL} OR PROPERTY_USE_CODE IS NULL
"""
DUPLICATE_ROLL_ROWS_SQL = f"""
SELECT BOOK, MAP, ITEM, RECORD_TYPE, count(*) AS copies, count(DISTINCT shard) AS shards
FROM roll_rows GROUP BY {_roll_columns()} HAVING count(*) > 1
"""
CONFLICTING_ROLL_RECORDS_SQL = with_steps(f"""
SELECT parcel_no, count(*) AS versions, CAST(sum(n) AS BIGINT) AS row_count, count(DISTINCT owners_name) AS owners
FROM (SELECT {_CLEAN_VIEW}, count(*) AS n FROM clean_roll WHERE parcel_no IS NOT NULL GROUP BY ALL)
GROUP BY parcel_no HAVING count(*) >= 2
""", ["clean_roll"])
_HOLDINGS = f"""
SELECT owner, count(DISTINCT parcel_no) AS parcels, sum(acres_clean) AS total_acres
FROM (SELECT {_norm('owners_name')} AS owner, parcel_no, acres_clean
  FROM (SELECT DISTINCT {_CLEAN_VIEW} FROM clean_roll))
WHERE owner IS NOT NULL GROUP BY owner
"""
OWNER_HOLDINGS_SQL = with_steps(_HOLDINGS, ["clean_roll"])
TOP_OWNERS_BY_PARCELS_SQL = with_steps(f"""
SELECT CAST(row_number() OVER (ORDER BY parcels DESC, owner ASC) AS INTEGER) AS rank, owner, parcels, total_acres
FROM ({_HOLDINGS}) QUALIFY rank <= 100
""", ["clean_roll"])
INVALID_ZIP_REPORT_SQL = with_steps("""
SELECT situs_zip, count(*) AS rows FROM clean_roll
WHERE situs_zip IS NULL OR trim(situs_zip) NOT IN (SELECT trim(zip) FROM zip_codes)
GROUP BY situs_zip
""", ["clean_roll"])
ZIP_CITY_MISMATCH_SQL = with_steps(f"""
SELECT zip, roll_city, count(*) AS rows FROM (
  SELECT trim(situs_zip) AS zip, {_norm('situs_city')} AS roll_city FROM clean_roll WHERE situs_city IS NOT NULL) r
WHERE zip IN (SELECT trim(zip) FROM zip_codes)
  AND NOT EXISTS (SELECT 1 FROM zip_codes z WHERE trim(z.zip) = r.zip AND {_norm('z.city')} = r.roll_city)
GROUP BY zip, roll_city
""", ["clean_roll"])
ZIP_WORK_PLAN_SQL = with_steps(f"""
SELECT situs_zip, parcel_rows, finished,
  CAST(row_number() OVER (ORDER BY parcel_rows DESC, situs_zip ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT c.situs_zip, count(*) AS parcel_rows,
    bool_or(f.situs_zip IS NOT NULL OR (c.situs_zip IS NULL AND f.is_null)) AS finished
  FROM clean_roll c LEFT JOIN (SELECT situs_zip, situs_zip IS NULL AS is_null FROM ({_FINISHED})) f
    ON c.situs_zip IS NOT DISTINCT FROM f.situs_zip
  GROUP BY c.situs_zip)
""", ["clean_roll"])
CLASSIFY_MAJOR_USE_CODES_SQL = with_steps(f"""
SELECT property_use_code,
  CASE WHEN regexp_full_match(trim(property_use_code), '[0-9]+') THEN try_cast(trim(property_use_code) AS INTEGER) END
AS use_code_value,
  {major_case('property_use_code')} AS major_category
FROM (SELECT DISTINCT property_use_code FROM clean_roll)
""", ["clean_roll"])
USE_CODE_REFRESH_REPORT_SQL = with_steps(f"""
SELECT parcel_no, old_code, new_code, {major_case('old_code')} AS old_major, {major_case('new_code')} AS new_major
FROM (SELECT DISTINCT c.parcel_no, c.property_use_code AS old_code, a.PUC AS new_code
  FROM clean_roll c JOIN attrs a ON c.parcel_no = a.parcel_no
  WHERE a.PUC IS NOT NULL AND a.PUC <> c.property_use_code)
""", ["clean_roll", "attrs"])
CUT_LEDGER_RECORDS_SQL = with_steps("SELECT * FROM ledger_records", ["ledger_records"])
DECODE_LEDGER_2M_SQL = with_steps("SELECT * FROM ledger_2m", ["ledger_2m"])
DECODE_LEDGER_2S_SQL = with_steps("SELECT * FROM ledger_2s", ["ledger_2s"])
DECODE_LEDGER_2P_SQL = with_steps("SELECT * FROM ledger_2p", ["ledger_2p"])
INGEST_TREASURER_LEDGER_SQL = with_steps("""
SELECT record, substring(record, 12, 2) AS tax_ext_rec_type, substring(record, 1, 8) AS tax_ext_parcel_book_map_item,
  substring(record, 9, 1) AS item_split, substring(record, 10, 2) AS tax_ext_rec_seq_num,
  substring(record, 14, 6) AS area_code
FROM ledger_records WHERE rec_type IN ('2M', '2S', '2P')
""", ["ledger_records"])
LEDGER_QUALITY_REPORT_SQL = with_steps(f"""
SELECT r.rec_type, count(*) AS pieces,
  count(*) FILTER (WHERE regexp_full_match(r.record, ' +')) AS blank_pieces,
  count(*) FILTER (WHERE coalesce(m.bad, s.bad, p.bad, FALSE)) AS bad_amount_pieces
FROM (SELECT row_number() OVER () AS id, * FROM ledger_records) r
LEFT JOIN (SELECT id, {_any_null(_DECIMALS_2M)} AS bad FROM (
  SELECT id, {_runs([(90, 10, "dec2", [f"{x}_tax" for x in _LEVIES[:5]]),
                 (150, 10, "dec2", [f"{x}_tax" for x in _LEVIES[5:]]),
                 (288, 6, "dec4", ["state_rate", "county_rate", "school_rate", "jr_college_rate", "city_rate"]),
                 (325, 6, "dec4", [f"{x}_rate" for x in _LEVIES[5:]]),
                 (461, 10, "dec4", [_AIDS[0]]), (471, 9, "dec4", _AIDS[1:])])}
  FROM (SELECT row_number() OVER () AS id, * FROM ledger_records) WHERE rec_type = '2M')) m ON m.id = r.id
LEFT JOIN (SELECT id, {_any_null(_DECIMALS_2S)} AS bad FROM (
  SELECT id, {_runs([(122, 10, "dec2", ["spec_dist_tax", "spec_dist_half_tax", "spec_dist_state_aid"]),
                 (152, 9, "dec2", ["fund_x_eaf"]), (272, 8, "dec4", ["spec_dist_tax_rate"])])}
  FROM (SELECT row_number() OVER () AS id, * FROM ledger_records) WHERE rec_type = '2S')) s ON s.id = r.id
LEFT JOIN (SELECT id, {_any_null(_DECIMALS_2P)} AS bad FROM (
  SELECT id, {_runs([(90, 10, "dec2", [f"{x}_tax" for x in _LEVIES_2P[:5]]),
                 (160, 10, "dec2", [f"{x}_tax" for x in _LEVIES_2P[5:]]),
                 (288, 6, "dec4", ["state_rate", "county_rate", "school_rate", "jr_college_rate", "city_rate"]),
                 (331, 6, "dec4", [f"{x}_rate" for x in _LEVIES_2P[5:]]),
                 (451, 10, "dec4", _AIDS)])}
  FROM (SELECT row_number() OVER () AS id, * FROM ledger_records) WHERE rec_type = '2P')) p ON p.id = r.id
GROUP BY r.rec_type
""", ["ledger_records"])
LEVY_TOTALS_BY_AREA_CODE_SQL = with_steps(f"""
SELECT area_code, count(*) AS records, count(DISTINCT tax_ext_parcel_book_map_item) AS parcels,
  CAST(sum(CASE WHEN {_levy_any()} THEN {_levy_sum()} END) AS DECIMAL(38,2)) AS levy_total,
  CAST(sum(CASE WHEN {" OR ".join(a + " IS NOT NULL" for a in _AIDS)}
       THEN {" + ".join(f"coalesce({a}, 0)" for a in _AIDS)} END) AS DECIMAL(38,4)) AS aid_total
FROM ledger_2m GROUP BY area_code
""", ["ledger_2m"])
EFFECTIVE_RATE_BY_AREA_CODE_SQL = with_steps(f"""
SELECT area_code, count(*) AS records, CAST(sum(v) AS DECIMAL(38,0)) AS assessed_total,
  CAST(sum(levy) AS DECIMAL(38,2)) AS levy_total, CAST(sum(levy) AS DOUBLE) * 100 / CAST(sum(v) AS DOUBLE) AS rate_per_100
FROM (SELECT area_code, CAST(primary_net_assessed_value AS DECIMAL(38,0)) AS v, {_levy_sum()} AS levy FROM ledger_2m
  WHERE regexp_full_match(primary_net_assessed_value, '[0-9]+')
    AND CAST(primary_net_assessed_value AS DECIMAL(38,0)) > 0
    AND {" AND ".join(f"{x}_tax IS NOT NULL" for x in _LEVIES)})
GROUP BY area_code
""", ["ledger_2m"])
_UNIONS = " UNION ALL ".join(
    f"SELECT tax_ext_parcel_book_map_item, item_split, tax_ext_rec_seq_num, area_code, '{x}' AS levy, "
    f"{x}_tax AS stated, {x}_rate AS rate, v FROM base"
    for x in _LEVIES
)
LEDGER_LEVY_RATE_CHECK_SQL = with_steps(f"""
, base AS (SELECT *, CASE WHEN regexp_full_match(primary_net_assessed_value, '[0-9]+')
                      THEN CAST(primary_net_assessed_value AS DECIMAL(20,0)) END AS v FROM ledger_2m),
levies AS ({_UNIONS})
SELECT tax_ext_parcel_book_map_item, item_split, tax_ext_rec_seq_num, area_code, levy, stated, expected,
  CAST(stated - expected AS DECIMAL(38,2)) AS difference
FROM (SELECT *, CAST(floor(v * rate) / 100 AS DECIMAL(38,2)) AS expected FROM levies
  WHERE stated IS NOT NULL AND rate IS NOT NULL AND v IS NOT NULL)
WHERE abs(stated - expected) > 1.00
""", ["ledger_2m"])
LEDGER_NET_TAX_BY_KEY_SQL = with_steps(f"""
SELECT tm.k AS tax_ext_parcel_book_map_item, tm.records_2m, coalesce(ts.records_2s, 0) AS records_2s, {_net(False)}
FROM totals_m tm LEFT JOIN totals_s ts ON tm.k = ts.k
""", ["totals_m", "totals_s"])
ASSESSED_VALUE_MISMATCH_SQL = with_steps(f"""
SELECT parcel_no, roll_value, ledger_value, ledger_value - roll_value AS difference FROM (
  SELECT DISTINCT c.parcel_no, {_ascii_int('c.lpv_assessed_value')} AS roll_value,
{_ascii_int('m.primary_net_assessed_value')} AS ledger_value
  FROM clean_roll c JOIN ledger_2m m ON c.parcel_no = m.tax_ext_parcel_book_map_item || replace(m.item_split, ' ', ''))
WHERE roll_value IS NOT NULL AND ledger_value IS NOT NULL AND roll_value <> ledger_value
""", ["clean_roll", "ledger_2m"])
PARCEL_SOURCE_COVERAGE_SQL = with_steps("""
SELECT parcel_no, bool_or(src = 0) AS in_roll, bool_or(src = 1) AS in_ledger, bool_or(src = 2) AS in_map,
  bool_or(src = 3) AS in_crosswalk
FROM (SELECT parcel_no, 0 AS src FROM clean_roll
  UNION ALL SELECT tax_ext_parcel_book_map_item || replace(item_split, ' ', ''), 1 FROM ledger_2m
  UNION ALL SELECT APN, 2 FROM parcel_shapes UNION ALL SELECT apn, 3 FROM tract_crosswalk)
WHERE parcel_no IS NOT NULL GROUP BY parcel_no
""", ["clean_roll", "ledger_2m"])
EXTRACT_PAGE_AMOUNTS_SQL = with_steps(
    "SELECT fetch_id, run, parcel_no, fetched_at, http_status, amount, failure FROM outcomes", ["outcomes"]
)
_CURRENT = """
SELECT parcel_no, arg_max(amount, (fetched_at, fetch_id)) FILTER (WHERE amount IS NOT NULL) AS amount,
  arg_max(run, (fetched_at, fetch_id)) FILTER (WHERE amount IS NOT NULL) AS amount_run,
  max(fetched_at) FILTER (WHERE amount IS NOT NULL) AS amount_fetched_at,
  count(DISTINCT fetch_id) AS responses, arg_max({'f': failure}, (fetched_at, fetch_id)).f AS last_failure
FROM outcomes GROUP BY parcel_no
"""
CURRENT_AMOUNT_PER_PARCEL_SQL = with_steps(_CURRENT, ["outcomes"])
STREAM_CURRENT_AMOUNTS_SQL = CURRENT_AMOUNT_PER_PARCEL_SQL
FETCH_RUN_SUMMARY_SQL = with_steps("""
SELECT run, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(DISTINCT fetch_id) AS responses,
  count(DISTINCT parcel_no) AS parcels, count(amount) AS with_amount, count(error) AS with_error,
  count(*) FILTER (WHERE amount IS NULL AND error IS NULL) AS without_amount
FROM outcomes GROUP BY ALL
""", ["outcomes"])
STREAM_DEDUP_FETCH_LOG_SQL = "SELECT DISTINCT * FROM fetched_pages"
STREAM_FETCH_OUTCOMES_HOURLY_SQL = with_steps("""
SELECT run, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
  time_bucket(INTERVAL 1 HOUR, fetched_at) + INTERVAL 1 HOUR AS window_end,
  count(DISTINCT fetch_id) AS responses, count(DISTINCT fetch_id) FILTER (WHERE amount IS NULL) AS failures
FROM outcomes GROUP BY ALL
""", ["outcomes"])
STREAM_LEDGER_2M_INGEST_SQL = DECODE_LEDGER_2M_SQL
BACKFILL_UNTIL_SETTLED_SQL = with_steps("""
, firsts AS (SELECT parcel_no, min((fetched_at, fetch_id)) FILTER (WHERE amount IS NOT NULL) AS first_key,
                count(*) AS n FROM outcomes GROUP BY parcel_no)
SELECT p.parcel_no, f.amount,
  CAST(coalesce(CASE WHEN f.amount IS NOT NULL THEN f.k ELSE c.n END, 0) AS INTEGER) AS rounds,
  f.amount IS NOT NULL AS settled
FROM (SELECT DISTINCT parcel_no FROM clean_roll) p
LEFT JOIN firsts c ON p.parcel_no = c.parcel_no
LEFT JOIN (SELECT o.parcel_no, arg_min(o.amount, (o.fetched_at, o.fetch_id)) FILTER (WHERE o.amount IS NOT NULL) AS amount,
         count(*) FILTER (WHERE (o.fetched_at, o.fetch_id) <= fi.first_key) AS k
       FROM outcomes o JOIN firsts fi ON o.parcel_no = fi.parcel_no GROUP BY o.parcel_no) f
  ON p.parcel_no = f.parcel_no
""", ["clean_roll", "outcomes"])
INGEST_PARCEL_ATTRIBUTES_SQL = with_steps("SELECT * FROM attrs", ["attrs"])
COLLECT_TAX_AMOUNTS_SQL = with_steps(f"""
SELECT * FROM collected WHERE situs_zip IS NULL AND NOT EXISTS (SELECT 1 FROM ({_FINISHED}) f WHERE f.situs_zip IS NULL)
UNION ALL
SELECT * FROM collected WHERE situs_zip IS NOT NULL AND situs_zip NOT IN
  (SELECT situs_zip FROM ({_FINISHED}) WHERE situs_zip IS NOT NULL)
""", ["collected"])
CONSOLIDATE_TAX_AMOUNTS_SQL = with_steps("SELECT * FROM consolidated", ["consolidated"])
BACKFILL_TAX_AMOUNTS_SQL = with_steps("SELECT * FROM backfilled", ["backfilled"])
RECONCILE_LEDGER_TAXES_SQL = with_steps("SELECT * FROM reconciled", ["reconciled"])
RECONCILE_BY_FULL_KEY_SQL = with_steps(
    "SELECT * FROM reconciled", ["reconciled"], {"totals_m": _totals_m(_KEY9), "totals_s": _totals_s(_KEY9)}
)
RECONCILE_MISSING_AS_ZERO_SQL = with_steps("SELECT * FROM reconciled", ["reconciled"], {"reconciled": _reconciled(True)})
REVERIFY_DISCREPANCIES_SQL = with_steps("SELECT * FROM verified", ["verified"])
_SPLIT_NET = " + ".join([f"tm.{x}_tax" for x in _LEVIES] + ["ts.spec_dist_tax"])
_SPLIT_AID = " + ".join([f"tm.{a}" for a in _AIDS] + ["ts.spec_dist_state_aid"])
SPLIT_KEY_RECONCILE_CHANGES_SQL = with_steps(f"""
, base AS (SELECT coalesce(tm.k, ts.k) AS k, CAST(({_SPLIT_NET}) - ({_SPLIT_AID}) AS DECIMAL(38,4)) AS t
       FROM totals_m tm FULL JOIN totals_s ts ON tm.k = ts.k),
full_m AS ({_totals_m(_KEY9)}), full_s AS ({_totals_s(_KEY9)}),
full_k AS (SELECT coalesce(tm.k, ts.k) AS k, CAST(({_SPLIT_NET}) - ({_SPLIT_AID}) AS DECIMAL(38,4)) AS t
       FROM full_m tm FULL JOIN full_s ts ON tm.k = ts.k)
SELECT r.parcel_no, r.tax_2023, b.t AS treasurer_tax_base_key, f.t AS treasurer_tax_full_key,
  {_flag('b.t', 'r.tax_2023')} AS verified_base_key, {_flag('f.t', 'r.tax_2023')} AS verified_full_key
FROM (SELECT DISTINCT parcel_no, tax_2023 FROM backfilled) r
LEFT JOIN base b ON r.parcel_no = b.k
LEFT JOIN full_k f ON r.parcel_no = f.k
WHERE b.t IS DISTINCT FROM f.t
""", ["backfilled", "totals_m", "totals_s"])
CATEGORIZE_PARCELS_SQL = with_steps("SELECT * FROM categorized", ["categorized"])
ASSIGN_CENSUS_TRACTS_SQL = with_steps("SELECT * FROM final", ["final"])
PARCEL_TAX_FULL_RUN_SQL = ASSIGN_CENSUS_TRACTS_SQL
ASSIGN_TRACTS_BY_DISTINCT_TRACT_SQL = with_steps("SELECT * FROM final", ["final"], {"final": FINAL_DISTINCT_TRACTS})
CROSSWALK_AMBIGUOUS_PARCELS_SQL = """
SELECT apn, count(*) AS crosswalk_rows, count(DISTINCT TRACTCE) AS distinct_tracts
FROM tract_crosswalk GROUP BY apn HAVING count(*) > 1
"""
CLEAN_TRACT_CROSSWALK_SQL = """
SELECT apn AS parcel_no, min(TRACTCE) AS TRACTCE FROM tract_crosswalk GROUP BY apn HAVING count(*) = 1
"""
PRODUCTIVE_PARCEL_TAX_PER_ACRE_SQL = with_steps(f"""
SELECT parcel_no, situs_zip, CASE WHEN m = 'TBD' THEN 'Other' ELSE m END AS major_category, tax_2023, acres_clean,
  tax_per_acre
FROM (SELECT *, {major_case('property_use_code')} AS m FROM consolidated)
WHERE m IS NOT NULL AND m NOT IN ('Government', 'Agricultural')
""", ["consolidated"])
TAX_PER_ACRE_BY_TRACT_SQL = with_steps(_by_group("TRACTCE", "TRACTCE"), ["final"])
TAX_PER_ACRE_BY_ZIP_SQL = with_steps(_by_group("situs_zip", "situs_zip"), ["final"])
TAX_PER_ACRE_BY_CITY_SQL = with_steps(_by_group(_norm("city"), "city"), ["final"])
MAJOR_CATEGORY_SUMMARY_SQL = with_steps(_by_group("major_category", "major_category"), ["final"])
TOP_PARCELS_BY_TAX_PER_ACRE_SQL = with_steps(f"""
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY tax_per_acre DESC, parcel_no ASC) AS INTEGER) AS rank,
  parcel_no, tax_per_acre
FROM (SELECT {_norm('city')} AS city, parcel_no, max(tax_per_acre) AS tax_per_acre FROM final
  WHERE city IS NOT NULL AND tax_per_acre IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
""", ["final"])
CATEGORY_TAX_SHARE_BY_CITY_SQL = with_steps(f"""
SELECT city, major_category, category_tax, city_tax,
  CASE WHEN city_tax <> 0 THEN CAST(category_tax AS DOUBLE) / CAST(city_tax AS DOUBLE) END AS share
FROM (SELECT *, CAST(sum(category_tax) OVER (PARTITION BY city) AS DECIMAL(38,2)) AS city_tax FROM (
  SELECT city, major_category, CAST(sum(tax_2023) AS DECIMAL(38,2)) AS category_tax FROM (
SELECT DISTINCT parcel_no, {_norm('city')} AS city, major_category, tax_2023 FROM final
WHERE city IS NOT NULL AND major_category IS NOT NULL AND tax_2023 IS NOT NULL)
  GROUP BY ALL))
""", ["final"])
VACANT_LAND_SHARE_BY_TRACT_SQL = with_steps("""
SELECT TRACTCE, sum(acres_clean) AS total_acres,
  coalesce(sum(acres_clean) FILTER (WHERE major_category = 'Vacant'), 0) AS vacant_acres,
  coalesce(sum(acres_clean) FILTER (WHERE major_category = 'Vacant'), 0) / sum(acres_clean) AS vacant_share
FROM (SELECT DISTINCT parcel_no, TRACTCE, major_category, acres_clean FROM final
  WHERE TRACTCE IS NOT NULL AND acres_clean > 0)
GROUP BY TRACTCE
""", ["final"])
ASSESSED_VALUE_PER_ACRE_BY_TRACT_SQL = with_steps(f"""
SELECT TRACTCE, count(DISTINCT parcel_no) AS parcels, CAST(sum(value) AS BIGINT) AS assessed_total,
  sum(acres_clean) AS total_acres, CAST(sum(value) AS DOUBLE) / sum(acres_clean) AS value_per_acre
FROM (SELECT DISTINCT c.parcel_no, t.TRACTCE, {_ascii_int('c.lpv_assessed_value')} AS value, c.acres_clean
  FROM clean_roll c JOIN (SELECT apn, min(TRACTCE) AS TRACTCE FROM tract_crosswalk GROUP BY apn
                          HAVING count(*) = 1) t ON c.parcel_no = t.apn)
WHERE value IS NOT NULL AND acres_clean > 0
GROUP BY TRACTCE
""", ["clean_roll"])
DISCREPANCY_RATE_BY_ZIP_SQL = with_steps("""
SELECT situs_zip, count(*) AS rows, count(*) FILTER (WHERE treasurer_verified_first = 'N') AS flagged_first,
  count(*) FILTER (WHERE treasurer_verified = 'N') AS flagged_final,
  CAST(count(*) FILTER (WHERE treasurer_verified = 'N') AS DOUBLE) / count(*) AS final_rate
FROM verified GROUP BY situs_zip
""", ["verified"])


LOOKUP_TAX_PAGES_LIVE_SQL = with_steps(f"""
SELECT parcel_no, http_status, amount, CASE WHEN amount IS NULL THEN coalesce(error, CASE WHEN found THEN 'no amount' ELSE 'no response' END) END AS failure
FROM (SELECT c.parcel_no, CASE WHEN p.address IS NOT NULL AND p.error IS NULL THEN 200 ELSE p.http_status END AS http_status, p.error, p.address IS NOT NULL AS found, CASE WHEN p.error IS NULL THEN {_AMOUNT} END AS amount
      FROM (SELECT DISTINCT parcel_no FROM clean_roll WHERE parcel_no IS NOT NULL) c
      LEFT JOIN recorded_pages p ON p.address = 'https://bills.county-tax.invalid/parcel?Parcel=' || c.parcel_no)
""", ["clean_roll"])
REFRESH_AMOUNTS_FROM_SITE_SQL = LOOKUP_TAX_PAGES_LIVE_SQL.replace("WITH clean_roll", f"WITH outcomes AS ({OUTCOMES}), clean_roll", 1).replace(
    "\nSELECT parcel_no, http_status, amount, CASE", ", site AS (SELECT parcel_no, http_status, amount, CASE", 1
) + """)
SELECT parcel_no, previous_amount, coalesce(now, previous_amount) AS amount,
  coalesce(now, previous_amount) IS DISTINCT FROM previous_amount AS changed, failure
FROM (SELECT coalesce(o.parcel_no, s.parcel_no) AS parcel_no, o.amount AS previous_amount, s.amount AS now, s.failure
      FROM (SELECT parcel_no, arg_max(amount, (fetched_at, fetch_id)) FILTER (amount IS NOT NULL) AS amount FROM outcomes GROUP BY parcel_no) o
      FULL JOIN site s ON o.parcel_no = s.parcel_no)
"""
TAX_AMOUNT_HISTORY_SQL = with_steps("""
SELECT parcel_no, version, amount, valid_from, lead(valid_from) OVER (PARTITION BY parcel_no ORDER BY version) AS valid_to, responses
FROM (
  SELECT parcel_no, CAST(version AS INTEGER) AS version, min(amount) AS amount, min(fetched_at) AS valid_from, count(*) AS responses
  FROM (
    SELECT *, sum(CAST(amount IS DISTINCT FROM before AS INTEGER)) OVER (PARTITION BY parcel_no ORDER BY fetched_at, fetch_id) AS version
    FROM (SELECT *, lag(amount) OVER (PARTITION BY parcel_no ORDER BY fetched_at, fetch_id) AS before FROM outcomes WHERE amount IS NOT NULL))
  GROUP BY parcel_no, version)
""", ["outcomes"])
_AREA_RATES = """
SELECT area_code, CAST(sum(v) AS HUGEINT) AS assessed_total, CAST(sum(levy) * 100 AS HUGEINT) AS levy_cents
FROM (SELECT area_code, CASE WHEN regexp_full_match(primary_net_assessed_value, '[0-9]+') THEN CAST(primary_net_assessed_value AS HUGEINT) END AS v, {levy} AS levy FROM ledger_2m)
WHERE v > 0 AND levy IS NOT NULL GROUP BY area_code
""".format(levy=" + ".join(f"{x}_tax" for x in _LEVIES))
CHECK_AMOUNTS_BY_AREA_RATE_SQL = with_steps(f"""
SELECT parcel_no, tax_area_code, assessed_value, tax_2023, expected_tax, {_flag('expected_tax', 'tax_2023')} AS area_verified
FROM (
  SELECT r.parcel_no, r.tax_area_code, r.assessed_value, b.tax_2023,
    CAST(CAST(r.assessed_value AS HUGEINT) * a.levy_cents // a.assessed_total AS DECIMAL(36,0)) * 0.01 AS expected_tax
  FROM (SELECT DISTINCT parcel_no, tax_area_code, {_ascii_int('lpv_assessed_value')} AS assessed_value FROM clean_roll) r
  JOIN (SELECT parcel_no, max(tax_2023) AS tax_2023 FROM backfilled WHERE tax_2023 IS NOT NULL GROUP BY parcel_no) b ON r.parcel_no = b.parcel_no
  LEFT JOIN ({_AREA_RATES}) a ON r.tax_area_code = a.area_code)
""", ["clean_roll", "backfilled", "ledger_2m"])
SHIFT_LEVIES_TO_LAND_SQL = with_steps(f"""
SELECT parcel_no, tax_area_code, land_value, tax_2023,
  CASE WHEN sum(land_value) OVER area <> 0
       THEN CAST(sum(tax_2023) OVER area AS DOUBLE) * land_value / CAST(sum(land_value) OVER area AS DOUBLE) END AS tax_on_land
FROM (SELECT parcel_no, max(tax_2023) AS tax_2023 FROM categorized WHERE tax_2023 > 0 GROUP BY parcel_no)
JOIN (SELECT parcel_no, min(tax_area_code) AS tax_area_code, min(v) AS land_value
      FROM (SELECT parcel_no, tax_area_code, {_ascii_int('land_full_cash_value')} AS v FROM clean_roll)
      GROUP BY parcel_no
      HAVING count(DISTINCT (tax_area_code, v)) = 1 AND bool_and(tax_area_code IS NOT NULL AND v IS NOT NULL)) USING (parcel_no)
WINDOW area AS (PARTITION BY tax_area_code)
""", ["categorized", "clean_roll"])

_BILLED_BY_TRACT = " UNION ALL ".join(
    [f"SELECT {_KEY9} AS k, '{x}' AS recipient, {x}_tax AS amount FROM ledger_2m" for x in _LEVIES]
    + [f"SELECT {_KEY9}, 'spec_dist', spec_dist_tax FROM ledger_2s"]
)
TAX_RECIPIENTS_BY_TRACT_SQL = with_steps(f"""
SELECT TRACTCE, recipient, billed, CAST(billed AS DOUBLE) / nullif(CAST(sum(billed) OVER (PARTITION BY TRACTCE) AS DOUBLE), 0) AS share
FROM (SELECT TRACTCE, recipient, CAST(sum(amount) AS DECIMAL(38,2)) AS billed
      FROM ({_BILLED_BY_TRACT}) LEFT JOIN ({CLEAN_TRACT_CROSSWALK_SQL}) ON k = parcel_no
      WHERE amount IS NOT NULL GROUP BY ALL)
""", ["ledger_2m", "ledger_2s"])


def _short_int(x: str, digits: int) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[0-9]{{1,{digits}}}') THEN CAST(trim({x}) AS BIGINT) END"


HOME_TAX_RATE_BY_VALUE_SQL = with_steps(f"""
SELECT tax_area_code, CAST(tenth AS INTEGER) AS tenth, count(*) AS homes, CAST(sum(value) AS DECIMAL(38,0)) AS total_value,
  CAST(sum(tax_2023) AS DECIMAL(38,2)) AS total_tax, CAST(sum(tax_2023) AS DOUBLE) / CAST(sum(value) AS DOUBLE) AS tax_rate
FROM (
  SELECT *, 1 + 10 * (rank() OVER (PARTITION BY tax_area_code ORDER BY value) - 1) // count(*) OVER (PARTITION BY tax_area_code) AS tenth
  FROM (SELECT parcel_no, max(tax_2023) AS tax_2023 FROM categorized WHERE tax_2023 > 0 AND major_category = 'SFR' GROUP BY parcel_no)
  JOIN (SELECT parcel_no, min(tax_area_code) AS tax_area_code, min(v) AS value
        FROM (SELECT parcel_no, tax_area_code, {_short_int('land_full_cash_value', 17)} + {_short_int('imp_full_cash_value', 17)} AS v FROM clean_roll)
        GROUP BY parcel_no
        HAVING count(DISTINCT (tax_area_code, v)) = 1 AND bool_and(tax_area_code IS NOT NULL AND v > 0 IS TRUE)) USING (parcel_no))
GROUP BY tax_area_code, tenth
""", ["categorized", "clean_roll"])
COMPARABLE_LAND_VALUES_SQL = with_steps(f"""
, homes AS (
  SELECT parcel_no, TRACTCE, min(lot) AS lot_size, min(land) AS land_value
  FROM (SELECT parcel_no, {major_case('property_use_code')} AS m, {_short_int('acres', 18)} AS lot, {_short_int('land_full_cash_value', 18)} AS land FROM clean_roll)
  JOIN ({CLEAN_TRACT_CROSSWALK_SQL}) USING (parcel_no)
  GROUP BY ALL
  HAVING count(DISTINCT (m, lot, land)) = 1 AND bool_and((m = 'SFR' AND lot > 0 AND land IS NOT NULL) IS TRUE)),
near AS (
  SELECT h.parcel_no, o.parcel_no AS other, o.land_value AS other_value,
    row_number() OVER (PARTITION BY h.parcel_no ORDER BY abs(o.lot_size - h.lot_size), o.parcel_no) AS place
  FROM homes h JOIN homes o ON h.TRACTCE = o.TRACTCE AND h.parcel_no <> o.parcel_no)
SELECT parcel_no, TRACTCE, lot_size, land_value, coalesce(others, []) AS comparables, mean AS comparable_value
FROM homes LEFT JOIN (
  SELECT parcel_no, list(other ORDER BY place) AS others, CAST(sum(other_value) AS DOUBLE) / count(*) AS mean
  FROM near WHERE place <= 5 GROUP BY parcel_no) USING (parcel_no)
""", ["clean_roll"])
ACCOUNT_FOR_PARCELS_SQL = with_steps(f"""
SELECT parcel_no, CASE WHEN final_rows > 0 THEN 'final' WHEN in_zip THEN 'land use' WHEN in_clean THEN 'unknown zip'
  WHEN in_type THEN 'no use code' ELSE 'record type' END AS outcome, raw_rows, coalesce(final_rows, 0) AS final_rows
FROM (
  SELECT lpad(BOOK, 3, '0') || lpad(MAP, 2, '0') || ({_ITEM}) AS parcel_no, count(*) AS raw_rows, bool_or({_IS_PARCEL}) AS in_type
  FROM roll_rows GROUP BY 1)
LEFT JOIN (
  SELECT parcel_no, TRUE AS in_clean, bool_or(trim(situs_zip) IN (SELECT trim(zip) FROM zip_codes)) AS in_zip
  FROM clean_roll GROUP BY parcel_no) USING (parcel_no)
LEFT JOIN (SELECT parcel_no, count(*) AS final_rows FROM final GROUP BY parcel_no) USING (parcel_no)
WHERE parcel_no IS NOT NULL
""", ["clean_roll", "final"])

JOB_SQL: dict[str, str] = {
    "tax_recipients_by_tract": TAX_RECIPIENTS_BY_TRACT_SQL,
    "home_tax_rate_by_value": HOME_TAX_RATE_BY_VALUE_SQL,
    "comparable_land_values": COMPARABLE_LAND_VALUES_SQL,
    "account_for_parcels": ACCOUNT_FOR_PARCELS_SQL,
    "ingest_assessor_roll": INGEST_ASSESSOR_ROLL_SQL,
    "quarantine_roll_rows": QUARANTINE_ROLL_ROWS_SQL,
    "duplicate_roll_rows": DUPLICATE_ROLL_ROWS_SQL,
    "conflicting_roll_records": CONFLICTING_ROLL_RECORDS_SQL,
    "owner_holdings": OWNER_HOLDINGS_SQL,
    "top_owners_by_parcels": TOP_OWNERS_BY_PARCELS_SQL,
    "invalid_zip_report": INVALID_ZIP_REPORT_SQL,
    "zip_city_mismatch": ZIP_CITY_MISMATCH_SQL,
    "zip_work_plan": ZIP_WORK_PLAN_SQL,
    "classify_major_use_codes": CLASSIFY_MAJOR_USE_CODES_SQL,
    "use_code_refresh_report": USE_CODE_REFRESH_REPORT_SQL,
    "cut_ledger_records": CUT_LEDGER_RECORDS_SQL,
    "decode_ledger_2m": DECODE_LEDGER_2M_SQL,
    "decode_ledger_2s": DECODE_LEDGER_2S_SQL,
    "decode_ledger_2p": DECODE_LEDGER_2P_SQL,
    "ingest_treasurer_ledger": INGEST_TREASURER_LEDGER_SQL,
    "ledger_quality_report": LEDGER_QUALITY_REPORT_SQL,
    "levy_totals_by_area_code": LEVY_TOTALS_BY_AREA_CODE_SQL,
    "effective_rate_by_area_code": EFFECTIVE_RATE_BY_AREA_CODE_SQL,
    "ledger_levy_rate_check": LEDGER_LEVY_RATE_CHECK_SQL,
    "ledger_net_tax_by_key": LEDGER_NET_TAX_BY_KEY_SQL,
    "assessed_value_mismatch": ASSESSED_VALUE_MISMATCH_SQL,
    "parcel_source_coverage": PARCEL_SOURCE_COVERAGE_SQL,
    "extract_page_amounts": EXTRACT_PAGE_AMOUNTS_SQL,
    "current_amount_per_parcel": CURRENT_AMOUNT_PER_PARCEL_SQL,
    "stream_current_amounts": STREAM_CURRENT_AMOUNTS_SQL,
    "lookup_tax_pages_live": LOOKUP_TAX_PAGES_LIVE_SQL,
    "refresh_amounts_from_site": REFRESH_AMOUNTS_FROM_SITE_SQL,
    "tax_amount_history": TAX_AMOUNT_HISTORY_SQL,
    "check_amounts_by_area_rate": CHECK_AMOUNTS_BY_AREA_RATE_SQL,
    "shift_levies_to_land": SHIFT_LEVIES_TO_LAND_SQL,
    "fetch_run_summary": FETCH_RUN_SUMMARY_SQL,
    "stream_dedup_fetch_log": STREAM_DEDUP_FETCH_LOG_SQL,
    "stream_fetch_outcomes_hourly": STREAM_FETCH_OUTCOMES_HOURLY_SQL,
    "stream_ledger_2m_ingest": STREAM_LEDGER_2M_INGEST_SQL,
    "backfill_until_settled": BACKFILL_UNTIL_SETTLED_SQL,
    "ingest_parcel_attributes": INGEST_PARCEL_ATTRIBUTES_SQL,
    "collect_tax_amounts": COLLECT_TAX_AMOUNTS_SQL,
    "consolidate_tax_amounts": CONSOLIDATE_TAX_AMOUNTS_SQL,
    "backfill_tax_amounts": BACKFILL_TAX_AMOUNTS_SQL,
    "reconcile_ledger_taxes": RECONCILE_LEDGER_TAXES_SQL,
    "reconcile_by_full_key": RECONCILE_BY_FULL_KEY_SQL,
    "reconcile_missing_as_zero": RECONCILE_MISSING_AS_ZERO_SQL,
    "reverify_discrepancies": REVERIFY_DISCREPANCIES_SQL,
    "split_key_reconcile_changes": SPLIT_KEY_RECONCILE_CHANGES_SQL,
    "categorize_parcels": CATEGORIZE_PARCELS_SQL,
    "assign_census_tracts": ASSIGN_CENSUS_TRACTS_SQL,
    "parcel_tax_full_run": PARCEL_TAX_FULL_RUN_SQL,
    "assign_tracts_by_distinct_tract": ASSIGN_TRACTS_BY_DISTINCT_TRACT_SQL,
    "crosswalk_ambiguous_parcels": CROSSWALK_AMBIGUOUS_PARCELS_SQL,
    "clean_tract_crosswalk": CLEAN_TRACT_CROSSWALK_SQL,
    "productive_parcel_tax_per_acre": PRODUCTIVE_PARCEL_TAX_PER_ACRE_SQL,
    "tax_per_acre_by_tract": TAX_PER_ACRE_BY_TRACT_SQL,
    "tax_per_acre_by_zip": TAX_PER_ACRE_BY_ZIP_SQL,
    "tax_per_acre_by_city": TAX_PER_ACRE_BY_CITY_SQL,
    "major_category_summary": MAJOR_CATEGORY_SUMMARY_SQL,
    "top_parcels_by_tax_per_acre": TOP_PARCELS_BY_TAX_PER_ACRE_SQL,
    "category_tax_share_by_city": CATEGORY_TAX_SHARE_BY_CITY_SQL,
    "vacant_land_share_by_tract": VACANT_LAND_SHARE_BY_TRACT_SQL,
    "assessed_value_per_acre_by_tract": ASSESSED_VALUE_PER_ACRE_BY_TRACT_SQL,
    "discrepancy_rate_by_zip": DISCREPANCY_RATE_BY_ZIP_SQL,
}


def statement(name: str) -> str:
    """The DuckDB statement of a job's result."""
    return JOB_SQL[name]
