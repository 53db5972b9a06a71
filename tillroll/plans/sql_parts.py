"""Shared pieces of the reference SQL (DuckDB dialect) that tests compare jobs with.

Each reference query reads the tables as views named after them and restates
a job's result independently of its Spark code: plain window functions,
``unnest`` and DuckDB's JSON functions.
"""

from __future__ import annotations


def current(split: str | None = None, name: str = "cur") -> str:
    """CTE of the current record per (split, idx): latest time, then most segments."""
    where = f"WHERE split = '{split}'" if split else ""
    return f"""{name} AS (
  SELECT idx, split, ground_truth, ocr, written_at FROM ocr_records {where}
  QUALIFY row_number() OVER (PARTITION BY split, idx ORDER BY written_at DESC, len(ocr) DESC) = 1
)"""


def truth(src: str, name: str = "tr") -> str:
    """CTEs adding ``true_total_raw`` and ``true_total`` to the rows of ``src``."""
    return f"""{name}_a AS (
  SELECT *, CASE
      WHEN ground_truth IS NULL OR NOT json_valid(ground_truth) THEN NULL
      WHEN json_type(ground_truth, '$.gt_parse.total') IS DISTINCT FROM 'OBJECT' THEN NULL
      ELSE json_extract(ground_truth, '$.gt_parse.total.total_price') END AS _tp
  FROM {src}
), {name}_b AS (
  SELECT *, CASE WHEN json_type(_tp) = 'ARRAY' THEN json_extract(_tp, '$[0]') ELSE _tp END AS _v
  FROM {name}_a
), {name}_c AS (
  SELECT *, CASE WHEN _v IS NULL OR json_type(_v) = 'NULL' THEN NULL
                 WHEN json_type(_v) = 'VARCHAR' THEN json_extract_string(_v, '$')
                 ELSE CAST(_v AS VARCHAR) END AS true_total_raw
  FROM {name}_b
), {name} AS (
  SELECT * EXCLUDE (_tp, _v), {robust('true_total_raw')} AS true_total FROM {name}_c
)"""


def robust(raw: str) -> str:
    """Robust normalisation of a raw total expression."""
    return (f"nullif(regexp_replace(regexp_replace(regexp_replace({raw}, '[^0-9.,]', '', 'g'), "
            f"'[.,][0-9]{{2}}$', ''), '[.,]', '', 'g'), '')")


def tokens(src: str, name: str = "tok", keep: str = "") -> str:
    """CTE of one row per segment of ``src`` with its 0-based ``pos``."""
    extra = f", {keep}" if keep else ""
    return f"""{name}_x AS (
  SELECT idx, split{extra}, generate_subscripts(ocr, 1) - 1 AS pos, unnest(ocr) AS seg FROM {src}
), {name} AS (
  SELECT idx, split{extra}, CAST(pos AS INTEGER) AS pos, seg.text AS text, seg.conf AS conf, seg.box AS box
  FROM {name}_x
)"""


def clean(src: str, name: str = "cln") -> str:
    """CTE of the clean tokens of ``src``: spaces trimmed, NULL and empty texts dropped."""
    return f"""{name} AS (
  SELECT * REPLACE (trim(text, ' ') AS text) FROM {src} WHERE length(trim(text, ' ')) > 0
)"""


def digits(text: str) -> str:
    """ASCII digits of a text expression."""
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def misread(text: str) -> str:
    """ASCII digits of a text expression after reading letters within its amounts as digits."""
    return digits(f"""translate(array_to_string(list_filter(
    regexp_extract_all({text}, '[0-9.,OoIlSB]+'), lambda run: regexp_matches(run, '[0-9]')), ''), 'OoIlSB', '001158')""")


def figures(split: str | None) -> str:
    """CTEs ending in ``fig``: per current record, truth and the OCR-ceiling flags."""
    return f"""WITH {current(split)},
{truth('cur')},
{tokens('tr', keep='true_total')},
{clean('tok')},
num AS (
  SELECT split, idx, {digits('text')} AS d FROM cln WHERE {digits('text')} <> ''
),
fig AS (
  SELECT t.split, t.idx, t.true_total,
         bool_or(n.d = t.true_total) AS total_exact,
         bool_or(contains(n.d, t.true_total)) AS total_substr
  FROM tr t LEFT JOIN num n ON n.split = t.split AND n.idx = t.idx
  GROUP BY t.split, t.idx, t.true_total
)"""


def distinct_words(name: str = "w") -> str:
    """CTE of the labelled words with identical rows once."""
    return f"{name} AS (SELECT DISTINCT * FROM labeled_words)"


def train_pages(name: str = "pg") -> str:
    """CTE of page sizes of the train images, from the PNG header."""
    return f"""{name} AS (
  SELECT idx, {png_size(16)} AS width, {png_size(20)} AS height
  FROM receipt_images WHERE split = 'train'
)"""


def png_size(offset: int) -> str:
    """Big-endian uint32 at a byte offset of a signed PNG of at least 24 bytes, else NULL."""
    start = 2 * offset + 1
    return (f"CASE WHEN content IS NOT NULL AND octet_length(content) >= 24 "
            f"AND substr(hex(content), 1, 16) = '89504E470D0A1A0A' "
            f"THEN CAST(CAST(('0x' || substr(hex(content), {start}, 8)) AS BIGINT) AS INTEGER) END")


def grid(v: str, size: str, clamp: bool = True) -> str:
    """``trunc(1000 * v / size)``, clamped to 0..1000 when asked; NULL for a bad size."""
    scaled = f"CAST(trunc(1000.0 * {v} / {size}) AS BIGINT)"
    if clamp:
        scaled = f"least(greatest({scaled}, 0), 1000)"
    return f"CAST(CASE WHEN {size} > 0 AND {v} IS NOT NULL THEN {scaled} END AS INTEGER)"


def rect(box: str = "box") -> str:
    """Select-list items ``x0, y0, x1, y1`` of a corner list."""
    return (f"list_min(list_transform({box}, lambda p: p[1])) AS x0, list_min(list_transform({box}, lambda p: p[2])) AS y0, "
            f"list_max(list_transform({box}, lambda p: p[1])) AS x1, list_max(list_transform({box}, lambda p: p[2])) AS y1")
