"""DuckDB SQL stating what each job returns, over tables registered as views by name.

These are independent statements of the results, used to test the Spark
jobs; they are not run by the jobs. Each constant is named for the job it
checks.
"""

from __future__ import annotations

from veilink.functions.phonetic import attribute_digest_sql as dig
from veilink.functions.phonetic import phonetic_code_sql as code
from veilink.schema import ATTRIBUTES, DECOY_MARKER

ATTRS = ", ".join(ATTRIBUTES)
MARKER = "'Fake Index'"


def _complete(cols, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return " AND ".join(f"{p}{c} IS NOT NULL" for c in cols)


def _encoded_clean(table: str, attrs=ATTRIBUTES) -> str:
    cells = ", ".join(f"{dig(a)} AS {a}" for a in attrs)
    return f"SELECT ncid, {cells} FROM {table} WHERE {_complete(['ncid', *attrs])}"


def _cells(table: str, where: str = "TRUE") -> str:
    return f"SELECT attribute, value FROM (UNPIVOT (SELECT {ATTRS} FROM {table} WHERE {where}) ON {ATTRS} INTO NAME attribute VALUE value)"


CLEAN_A = _complete(["ncid", *ATTRIBUTES])

PHONETIC_CODE = f"""
WITH v AS (SELECT DISTINCT attribute, value FROM ({_cells('people_a')}))
SELECT attribute, value, {code('value')} AS code FROM v
"""

ATTRIBUTE_DIGEST = f"""
WITH c AS (SELECT DISTINCT {code('value')} AS code FROM (SELECT DISTINCT value FROM ({_cells('people_a')})))
SELECT code, sha256(code) AS digest FROM c
"""

ENCODE_ATTRIBUTES = f"""
SELECT rec_no, ncid, {', '.join(f'{dig(a)} AS {a}' for a in ATTRIBUTES)} FROM people_a
"""

DROP_INCOMPLETE_ROWS = f"""
SELECT * FROM people_b WHERE rec_no IS NOT NULL AND {_complete(['ncid', *ATTRIBUTES])}
"""

SELECT_ATTRIBUTES = """
SELECT ncid, last_name, first_name, birth_age FROM people_a
WHERE ncid IS NOT NULL AND last_name IS NOT NULL AND first_name IS NOT NULL AND birth_age IS NOT NULL
"""

DECOY_BUDGET = f"""
WITH c AS (SELECT count(*) AS n FROM people_a WHERE {CLEAN_A})
SELECT CAST(t.noise AS INTEGER) AS noise, CAST(c.n AS BIGINT) AS clean_rows, CAST(c.n * t.noise // 100 AS BIGINT) AS decoys
FROM c, range(0, 101) AS t(noise)
"""

REMOVE_DECOYS = f"SELECT * FROM link_results WHERE ncid IS NOT NULL AND ncid <> {MARKER}"

MIXING_SORT = f"""
WITH e AS ({_encoded_clean('people_a')})
SELECT CAST(row_number() OVER (ORDER BY street_name, ncid, last_name, first_name, midl_name, res_city_desc, birth_age) AS BIGINT) AS pos,
       ncid, {ATTRS} FROM e
"""

WRITE_ENCODED_CSV = _encoded_clean("people_a")


def _csv_field(c: str) -> str:
    return f"""CASE WHEN regexp_matches({c}, '[,"\\r\\n]') THEN '"' || replace({c}, '"', '""') || '"' ELSE {c} END"""


EXPORT_SINGLE_CSV = f"""
WITH e AS ({_encoded_clean('people_a')}),
l AS (SELECT last_name, ncid, first_name, midl_name, street_name, res_city_desc, birth_age,
             concat_ws(',', {', '.join(_csv_field(c) for c in ['ncid', *ATTRIBUTES])}) AS line FROM e)
SELECT CAST(1 AS BIGINT) AS line_no, 'ncid,{','.join(ATTRIBUTES)}' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY last_name, ncid, first_name, midl_name, street_name, res_city_desc, birth_age) AS BIGINT), line FROM l
"""

_JOIN_ALL = " AND ".join(f"a.{c} = b.{c}" for c in ATTRIBUTES)
_JOIN_SUBSET = " AND ".join(f"a.{c} = b.{c}" for c in ["last_name", "first_name", "birth_age"])
_SUBSET = ["last_name", "first_name", "birth_age"]

LINK_PAIRS_CTE = f"""a AS ({_encoded_clean('people_a')}), b AS ({_encoded_clean('people_b')}),
p AS (SELECT DISTINCT a.ncid AS ncid_a, b.ncid AS ncid_b FROM a JOIN b ON {_JOIN_ALL})"""

LINK_ENCODED_OWNERS = f"WITH {LINK_PAIRS_CTE} SELECT ncid_a, ncid_b FROM p"

LINK_ON_SUBSET = f"""
WITH a AS ({_encoded_clean('people_a', _SUBSET)}), b AS ({_encoded_clean('people_b', _SUBSET)})
SELECT DISTINCT a.ncid AS ncid_a, b.ncid AS ncid_b FROM a JOIN b ON {_JOIN_SUBSET}
"""

PROTOCOL_END_TO_END = f"""
WITH a AS ({_encoded_clean('people_a')}), b AS ({_encoded_clean('people_b')})
SELECT a.* FROM a WHERE a.ncid <> {MARKER}
AND EXISTS (SELECT 1 FROM b WHERE b.ncid <> {MARKER} AND {_JOIN_ALL})
"""

_PROJECT = "'harbor study'"

RESOLVE_MATCHES = f"""
WITH e AS ({_encoded_clean('people_a')})
SELECT e.* FROM e WHERE e.ncid IN (
  SELECT ncid FROM link_results WHERE lower(project_name) = {_PROJECT} AND ncid IS NOT NULL AND ncid <> {MARKER})
"""

RESOLVE_LEFT_AS_WRITTEN = f"""
WITH e AS ({_encoded_clean('people_a')}),
l AS (SELECT ncid FROM link_results WHERE lower(project_name) = {_PROJECT})
SELECT {', '.join('e.' + c for c in ATTRIBUTES)} FROM e LEFT JOIN l ON e.ncid = l.ncid WHERE e.ncid <> {MARKER}
"""

RESOLVE_ALL_PROJECTS = f"""
WITH e AS ({_encoded_clean('people_a')}),
k AS (SELECT DISTINCT lower(project_name) AS project, ncid FROM link_results WHERE ncid IS NOT NULL AND ncid <> {MARKER})
SELECT k.project, e.* FROM e JOIN k ON e.ncid = k.ncid
"""

LINK_QUALITY_BY_NCID = f"""
WITH {LINK_PAIRS_CTE},
s AS (SELECT count(*) AS n FROM (SELECT DISTINCT ncid FROM people_a WHERE {CLEAN_A}) x
      JOIN (SELECT DISTINCT ncid FROM people_b WHERE {_complete(['ncid', *ATTRIBUTES])}) y USING (ncid)),
q AS (SELECT count(*) AS linked, count(*) FILTER (WHERE ncid_a = ncid_b) AS true_links FROM p)
SELECT CAST(q.linked AS BIGINT) AS linked_pairs, CAST(q.true_links AS BIGINT) AS true_links, CAST(s.n AS BIGINT) AS true_pairs,
  CASE WHEN q.linked > 0 THEN q.true_links / q.linked END AS precision,
  CASE WHEN s.n > 0 THEN q.true_links / s.n END AS recall
FROM q, s
"""

_DIGEST_COUNTS = """{side} AS (SELECT attribute, value AS digest, count(*) AS n FROM (UNPIVOT ({enc}) ON {attrs} INTO NAME attribute VALUE value) GROUP BY ALL)"""


def _digest_counts(side: str, table: str) -> str:
    enc = f"SELECT {ATTRS} FROM ({_encoded_clean(table)})"
    return _DIGEST_COUNTS.format(side=side, enc=enc, attrs=ATTRS)


LINK_FANOUT_BY_ATTRIBUTE = f"""
WITH {_digest_counts('ca', 'people_a')}, {_digest_counts('cb', 'people_b')}
SELECT attribute,
  CAST(coalesce(sum(ca.n * cb.n), 0) AS BIGINT) AS pairs,
  CAST(count(ca.n) AS BIGINT) AS a_codes,
  CAST(count(*) FILTER (WHERE ca.n IS NOT NULL AND cb.n IS NOT NULL) AS BIGINT) AS shared_codes
FROM ca FULL JOIN cb USING (attribute, digest) GROUP BY attribute
"""

TOP_BLOCKING_CODES = f"""
WITH {_digest_counts('ca', 'people_a')}, {_digest_counts('cb', 'people_b')},
j AS (SELECT attribute, digest, ca.n AS a_rows, cb.n AS b_rows, ca.n * cb.n AS pairs FROM ca JOIN cb USING (attribute, digest)),
r AS (SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY pairs DESC, digest) AS rank FROM j)
SELECT attribute, CAST(rank AS INTEGER) AS rank, digest, CAST(a_rows AS BIGINT) AS a_rows, CAST(b_rows AS BIGINT) AS b_rows,
  CAST(pairs AS BIGINT) AS pairs FROM r WHERE rank <= 10
"""

OWNER_OVERLAP_SUMMARY = f"""
WITH {LINK_PAIRS_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM people_a WHERE {CLEAN_A}) AS clean_a,
       (SELECT CAST(count(*) AS BIGINT) FROM people_b WHERE {_complete(['ncid', *ATTRIBUTES])}) AS clean_b,
       (SELECT CAST(count(*) AS BIGINT) FROM p) AS pairs,
       (SELECT CAST(count(DISTINCT ncid_a) AS BIGINT) FROM p) AS linked_a,
       (SELECT CAST(count(DISTINCT ncid_b) AS BIGINT) FROM p) AS linked_b
"""

CODE_OVERLAP_BETWEEN_OWNERS = f"""
WITH ca AS (SELECT DISTINCT attribute, {dig('value')} AS d FROM ({_cells('people_a')})),
cb AS (SELECT DISTINCT attribute, {dig('value')} AS d FROM ({_cells('people_b')})),
j AS (SELECT attribute, count(ca.d) AS a_codes, count(cb.d) AS b_codes,
        count(*) FILTER (WHERE ca.d IS NOT NULL AND cb.d IS NOT NULL) AS shared
      FROM ca FULL JOIN cb USING (attribute, d) GROUP BY attribute)
SELECT attribute, CAST(a_codes AS BIGINT) AS a_codes, CAST(b_codes AS BIGINT) AS b_codes, CAST(shared AS BIGINT) AS shared,
  CASE WHEN a_codes + b_codes - shared > 0 THEN shared / (a_codes + b_codes - shared) END AS jaccard FROM j
"""

_STD = "['NCID', 'last_name', 'first_name', 'midl_name', 'street_name', 'res_city_desc', 'birth_age']"
_NO_CR = "CASE WHEN suffix({x}, chr(13)) THEN substr({x}, 1, length({x}) - 1) ELSE {x} END"
HEADERS_CTE = f"""h AS (
  SELECT file_name, string_split(CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END, ',') AS header
  FROM (SELECT file_name, {_NO_CR.format(x='line')} AS t FROM upload_lines WHERE line_no = 1)),
cat AS (SELECT f.file_name, coalesce(CASE WHEN h.header[1] = '' THEN h.header[2:] ELSE h.header END, CAST([] AS VARCHAR[])) AS columns
  FROM (SELECT DISTINCT file_name FROM upload_lines) f LEFT JOIN h USING (file_name))"""

UPLOAD_CATALOG = f"WITH {HEADERS_CTE} SELECT file_name, columns FROM cat"

UPLOAD_SCHEMA_CHECK = f"""
WITH {HEADERS_CTE},
c AS (SELECT h.file_name, h.header[1] = '' AS has_index, cat.columns AS cols FROM h JOIN cat USING (file_name))
SELECT file_name, has_index,
  list_filter({_STD}, lambda s: NOT list_contains(cols, s)) AS missing,
  list_filter(cols, lambda x: NOT list_contains({_STD}, x)) AS extra,
  list_filter(cols, lambda x: list_contains({_STD}, x)) <> list_filter({_STD}, lambda s: list_contains(cols, s)) AS reordered
FROM c
"""

_DQ_FIELD = '"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^",][^,]*|'
PARSE_CTE = f"""{HEADERS_CTE},
d AS (SELECT file_name, line_no, uploaded_at, {_NO_CR.format(x='line')} AS t FROM upload_lines WHERE line_no > 1),
dl AS (SELECT d.file_name, d.line_no, d.uploaded_at, d.t, h.header,
         regexp_full_match(d.t, '(?:{_DQ_FIELD})(?:,(?:{_DQ_FIELD}))*') AS well_quoted
       FROM d JOIN h USING (file_name) WHERE d.t <> ''),
fl AS (SELECT *, CASE WHEN well_quoted THEN regexp_extract_all(',' || t, ',({_DQ_FIELD})', 1) END AS fields FROM dl),
ok AS (SELECT file_name, line_no, uploaded_at, header,
         list_transform(fields, lambda f: nullif(CASE WHEN starts_with(f, '"')
           THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(f, '^"(?:[^"]|"")*"(.*)$', 1)
           ELSE f END, '')) AS vals
       FROM fl WHERE well_quoted AND len(fields) = len(header)),
parsed AS (SELECT file_name, CAST(line_no AS INTEGER) AS line_no, vals[list_position(header, 'NCID')] AS ncid,
  {', '.join(f"vals[list_position(header, '{a}')] AS {a}" for a in ATTRIBUTES)}, header, uploaded_at FROM ok)"""

PARSE_UPLOAD_FILES = f"WITH {PARSE_CTE} SELECT file_name, line_no, ncid, {ATTRS} FROM parsed"

QUARANTINE_UPLOAD_LINES = f"""
WITH {PARSE_CTE}
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
  CASE WHEN well_quoted THEN 'field_count' ELSE 'unbalanced_quote' END AS reason,
  CAST(CASE WHEN well_quoted THEN len(fields) END AS INTEGER) AS field_count,
  CAST(len(header) AS INTEGER) AS expected_count
FROM fl WHERE NOT well_quoted OR len(fields) <> len(header)
"""

ENCODE_INCREMENTAL_UPLOADS = f"""
WITH {PARSE_CTE}
SELECT file_name, line_no, ncid, {', '.join(f'{dig(a)} AS {a}' for a in ATTRIBUTES)} FROM parsed
WHERE ncid IS NOT NULL AND {' AND '.join(f"(NOT list_contains(header, '{a}') OR {a} IS NOT NULL)" for a in ATTRIBUTES)}
"""

_CHECKS = f"""{HEADERS_CTE},
r AS (SELECT q.*, cat.columns AS fc FROM encode_requests q LEFT JOIN cat USING (file_name)),
v AS (SELECT *, CASE
  WHEN noise IS NULL OR matching_field IS NULL OR columns IS NULL THEN 'missing_fields'
  WHEN noise < 0 OR noise > 100 THEN 'bad_noise'
  WHEN fc IS NULL THEN 'file_not_found'
  WHEN NOT list_contains(fc, matching_field) THEN 'unknown_id_column'
  WHEN len(list_filter(columns, lambda c: c IS NULL OR NOT list_contains(fc, c))) > 0 THEN 'unknown_column'
  WHEN len(list_filter(columns, lambda c: c <> matching_field)) = 0 THEN 'no_attributes'
  END AS reason FROM r)"""

VALIDATE_ENCODE_REQUESTS = f"WITH {_CHECKS} SELECT request_id, reason IS NULL AS accepted, reason FROM v"

REQUEST_DECOY_BUDGETS = f"""
WITH {PARSE_CTE}, {_CHECKS.split(HEADERS_CTE + ',', 1)[1]},
acc AS (SELECT * FROM v WHERE reason IS NULL),
cnt AS (SELECT acc.request_id, acc.noise,
          count(ok.file_name) FILTER (WHERE list_bool_and(list_transform(list_append(acc.columns, acc.matching_field),
                  lambda c: ok.vals[list_position(ok.header, c)] IS NOT NULL))) AS clean_rows
        FROM acc LEFT JOIN ok USING (file_name) GROUP BY acc.request_id, acc.noise)
SELECT request_id, CAST(clean_rows AS BIGINT) AS clean_rows, CAST(clean_rows * noise // 100 AS BIGINT) AS budget FROM cnt
"""

DUPLICATE_UPLOAD_FILES = f"""
WITH c AS (SELECT file_name,
   max(CASE WHEN line_no = 1 THEN {_NO_CR.format(x='line')} END) AS head,
   string_agg({_NO_CR.format(x='line')}, chr(10) ORDER BY {_NO_CR.format(x='line')}) FILTER (WHERE line_no > 1) AS body
   FROM upload_lines GROUP BY file_name),
g AS (SELECT *, min(file_name) OVER (PARTITION BY head, body) AS group_file, count(*) OVER (PARTITION BY head, body) AS files FROM c)
SELECT file_name, group_file, CAST(files AS BIGINT) AS files FROM g WHERE files >= 2
"""

_LATEST = """latest AS (
  SELECT DISTINCT i.* FROM encoded_inbox i JOIN (
    SELECT owner_code, submission_id FROM (
      SELECT DISTINCT owner_code, submission_id, min(received_at) OVER (PARTITION BY submission_id) AS arrival
      FROM encoded_inbox)
    QUALIFY row_number() OVER (PARTITION BY owner_code ORDER BY arrival DESC, submission_id DESC) = 1) s
  USING (owner_code, submission_id))"""

LATEST_SUBMISSION_PER_OWNER = f"WITH {_LATEST} SELECT * FROM latest"

_IS_DIGEST = "regexp_full_match({x}, '[0-9a-f]{{64}}')"
_ID_COLS = ["ncid", *ATTRIBUTES]

DETECT_ID_COLUMN = f"""
WITH f AS (SELECT submission_id, min(owner_code) AS owner_code,
  {', '.join(f"bool_and(coalesce({_IS_DIGEST.format(x=c)}, true)) AS d_{c}" for c in _ID_COLS)}
  FROM encoded_inbox GROUP BY submission_id),
n AS (SELECT *, {' + '.join(f'CAST(NOT d_{c} AS INTEGER)' for c in _ID_COLS)} AS candidates FROM f)
SELECT submission_id, owner_code, CAST(candidates AS INTEGER) AS candidates,
  CASE WHEN candidates = 1 THEN coalesce({', '.join(f"CASE WHEN NOT d_{c} THEN '{c}' END" for c in _ID_COLS)}) END AS id_column
FROM n
"""

DIGEST_PROFILE = f"""
WITH src AS (SELECT owner_code, {ATTRS} FROM encoded_inbox),
c AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR attribute IN ({ATTRS})))
SELECT owner_code, attribute, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE {_IS_DIGEST.format(x='v')}) AS BIGINT) AS digests,
  CAST(count(*) FILTER (WHERE regexp_full_match(v, '[0-9A-F]{{64}}') AND regexp_matches(v, '[A-F]')) AS BIGINT) AS upper_hex,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT {_IS_DIGEST.format(x='v')}
     AND NOT (regexp_full_match(v, '[0-9A-F]{{64}}') AND regexp_matches(v, '[A-F]'))) AS BIGINT) AS other
FROM c GROUP BY owner_code, attribute
"""

_BAD_ROW = " OR ".join(f"{a} IS NULL OR NOT {_IS_DIGEST.format(x=a)}" for a in ATTRIBUTES)

SUBMISSION_VALIDATION = f"""
WITH a AS (SELECT submission_id, min(received_at) AS arrival FROM encoded_inbox GROUP BY submission_id),
s AS (SELECT i.submission_id, min(i.owner_code) AS owner_code, a.arrival, count(*) AS rows,
   count(*) FILTER (WHERE i.ncid IS NULL) AS null_ids,
   count(*) FILTER (WHERE {_BAD_ROW.replace(' ', ' ')}) AS bad_rows,
   count(*) FILTER (WHERE i.received_at > a.arrival + INTERVAL 24 HOURS) AS late_rows
   FROM encoded_inbox i JOIN a USING (submission_id) GROUP BY i.submission_id, a.arrival),
d AS (SELECT submission_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM encoded_inbox) GROUP BY submission_id)
SELECT submission_id, owner_code, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
  CAST(null_ids AS BIGINT) AS null_ids, CAST(bad_rows AS BIGINT) AS bad_rows, arrival, CAST(late_rows AS BIGINT) AS late_rows,
  null_ids = 0 AND bad_rows = 0 AS accepted
FROM s JOIN d USING (submission_id)
"""

INBOX_LINK_TO_REGISTER = f"""
WITH {_LATEST}, a AS ({_encoded_clean('people_a')}),
b AS (SELECT * FROM latest WHERE ncid IS NOT NULL AND ncid <> {MARKER})
SELECT DISTINCT b.owner_code, a.ncid AS ncid_a, b.ncid AS partner_ncid FROM a JOIN b ON {_JOIN_ALL}
"""

INBOX_OVERLAP_BY_OWNER = f"""
WITH {_LATEST}, a AS ({_encoded_clean('people_a')}),
b AS (SELECT * FROM latest WHERE ncid IS NOT NULL AND ncid <> {MARKER}),
l AS (SELECT DISTINCT b.owner_code, a.ncid AS ncid_a, b.ncid AS partner_ncid FROM a JOIN b ON {_JOIN_ALL}),
o AS (SELECT DISTINCT owner_code FROM latest)
SELECT o.owner_code,
  CAST((SELECT count(*) FROM b WHERE b.owner_code = o.owner_code) AS BIGINT) AS partner_rows,
  CAST((SELECT count(DISTINCT partner_ncid) FROM l WHERE l.owner_code = o.owner_code) AS BIGINT) AS linked_partner_ids,
  CAST((SELECT count(DISTINCT ncid_a) FROM l WHERE l.owner_code = o.owner_code) AS BIGINT) AS linked_a_ids
FROM o
"""

LINK_RESULTS_RECONCILIATION = f"""
WITH k AS (SELECT DISTINCT ncid FROM people_a WHERE ncid IS NOT NULL),
d AS (SELECT lower(project_name) AS project, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM link_results) GROUP BY 1),
s AS (SELECT lower(l.project_name) AS project, count(*) AS links,
   count(*) FILTER (WHERE l.ncid = {MARKER}) AS decoy_links,
   count(*) FILTER (WHERE l.ncid IS NULL) AS null_ids,
   count(*) FILTER (WHERE l.ncid IS NOT NULL AND l.ncid <> {MARKER} AND k.ncid IS NULL) AS unknown_ids,
   count(DISTINCT l.ncid) FILTER (WHERE l.ncid <> {MARKER} AND k.ncid IS NOT NULL) AS matched_ids
   FROM link_results l LEFT JOIN k ON l.ncid = k.ncid GROUP BY 1)
SELECT project, CAST(links AS BIGINT) AS links, CAST(links - n_distinct AS BIGINT) AS repeats, CAST(decoy_links AS BIGINT) AS decoy_links,
  CAST(null_ids AS BIGINT) AS null_ids, CAST(unknown_ids AS BIGINT) AS unknown_ids, CAST(matched_ids AS BIGINT) AS matched_ids
FROM s JOIN d USING (project)
"""

ONE_TO_MANY_LINKS = f"""
SELECT lower(project_name) AS project, ncid, CAST(count(DISTINCT partner_ncid) AS BIGINT) AS partners, CAST(count(*) AS BIGINT) AS rows
FROM link_results WHERE ncid IS NOT NULL AND partner_ncid IS NOT NULL AND ncid <> {MARKER} AND partner_ncid <> {MARKER}
GROUP BY 1, 2 HAVING count(DISTINCT partner_ncid) >= 2
"""

LATE_LINK_ROWS = """
WITH s AS (SELECT batch_id, min(received_at) AS start, max(received_at) AS last, count(*) AS rows FROM link_results GROUP BY batch_id)
SELECT s.batch_id, s.start, CAST(s.rows AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE l.received_at > s.start + INTERVAL 24 HOURS) AS BIGINT) AS late_rows,
  CAST((epoch_us(s.last) - epoch_us(s.start)) // 1000000 AS BIGINT) AS max_lag_seconds
FROM s JOIN link_results l USING (batch_id) GROUP BY ALL
HAVING count(*) FILTER (WHERE l.received_at > s.start + INTERVAL 24 HOURS) > 0
"""

PROJECT_NAME_VARIANTS = """
WITH n AS (SELECT project_name FROM link_results UNION ALL SELECT project_name FROM encode_requests),
k AS (SELECT lower(trim(project_name, ' ')) AS project_key, project_name FROM n)
SELECT project_key, list_sort(list(DISTINCT project_name)) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM k GROUP BY project_key HAVING count(DISTINCT project_name) >= 2
"""

CODE_COLLISION_PROFILE = f"""
WITH v AS (SELECT attribute, value, count(*) AS n FROM ({_cells('people_a')}) GROUP BY ALL)
SELECT attribute, {code('value')} AS code, CAST(count(*) AS BIGINT) AS distinct_values, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY attribute, 2
"""

_DICTIONARY = """dict AS (
  SELECT sha256(substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', CAST(i // 343 + 1 AS INTEGER), 1)
     || CAST(i // 49 % 7 AS VARCHAR) || CAST(i // 7 % 7 AS VARCHAR) || CAST(i % 7 AS VARCHAR)) AS digest,
     substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', CAST(i // 343 + 1 AS INTEGER), 1)
     || CAST(i // 49 % 7 AS VARCHAR) || CAST(i // 7 % 7 AS VARCHAR) || CAST(i % 7 AS VARCHAR) AS code
  FROM range(0, 12348) t(i))"""

DICTIONARY_REVERSAL_AUDIT = f"""
WITH {_DICTIONARY},
c AS (UNPIVOT (SELECT owner_code, {ATTRS} FROM encoded_inbox) ON {ATTRS} INTO NAME attribute VALUE v)
SELECT owner_code, attribute, CAST(count(*) AS BIGINT) AS cells, CAST(count(dict.code) AS BIGINT) AS reversed,
  CASE WHEN count(*) > 0 THEN count(dict.code) / count(*) END AS share
FROM c LEFT JOIN dict ON c.v = dict.digest GROUP BY owner_code, attribute
"""

DECOY_DETECTABILITY = f"""
WITH {_DICTIONARY},
r AS (SELECT row_number() OVER () AS rid, * FROM encoded_inbox),
c AS (UNPIVOT (SELECT rid, {ATTRS} FROM r) ON {ATTRS} INTO NAME attribute VALUE v),
bad AS (SELECT c.rid, count(*) FILTER (WHERE regexp_matches(substr(dict.code, 2, 3), '0[0-9]*[1-9]')) AS n
        FROM c JOIN dict ON c.v = dict.digest GROUP BY c.rid)
SELECT submission_id, min(owner_code) AS owner_code, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE ncid = {MARKER}) AS BIGINT) AS marker_rows,
  CAST(coalesce(sum(bad.n) FILTER (WHERE ncid = {MARKER}), 0) AS BIGINT) AS marker_impossible,
  CAST(coalesce(sum(bad.n) FILTER (WHERE ncid IS NULL OR ncid <> {MARKER}), 0) AS BIGINT) AS other_impossible
FROM r LEFT JOIN bad USING (rid) GROUP BY submission_id
"""

DUPLICATE_NCID_REPORT = f"""
WITH v AS (SELECT ncid, {ATTRS}, count(*) AS n FROM people_a WHERE ncid IS NOT NULL GROUP BY ALL)
SELECT ncid, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions FROM v GROUP BY ncid HAVING sum(n) >= 2
"""

_ALL_COLS = ["ncid", *ATTRIBUTES]
ATTRIBUTE_COMPLETENESS = f"""
WITH r AS (SELECT *, {' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in _ALL_COLS)} AS row_nulls FROM people_a),
src AS (SELECT row_nulls, {', '.join(_ALL_COLS)} FROM r),
c AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR column_name IN ({', '.join(_ALL_COLS)})))
SELECT column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE v = '') AS BIGINT) AS empty,
  CAST(count(*) FILTER (WHERE v <> '' AND (starts_with(v, ' ') OR suffix(v, ' '))) AS BIGINT) AS padded,
  CAST(count(*) FILTER (WHERE v IS NULL AND row_nulls = 1) AS BIGINT) AS only_here
FROM c GROUP BY column_name
"""

WHITESPACE_SENSITIVITY = f"""
WITH v AS (SELECT attribute, value, count(*) AS n FROM ({_cells('people_a')}) GROUP BY ALL)
SELECT attribute, CAST(sum(n) AS BIGINT) AS cells,
  CAST(coalesce(sum(n) FILTER (WHERE {code('value')} <> {code("trim(value, ' ')")}), 0) AS BIGINT) AS changed
FROM v GROUP BY attribute
"""

INGEST_LINK_RESULTS = """
SELECT project_name, ncid, partner_ncid, min(received_at) AS first_received, CAST(count(*) AS BIGINT) AS deliveries
FROM link_results WHERE ncid IS NOT NULL AND partner_ncid IS NOT NULL GROUP BY ALL
"""

DAILY_LINK_COUNTS_STREAM = f"""
SELECT lower(project_name) AS project, CAST(timezone('UTC', received_at) AS DATE) AS day,
  CAST(count(DISTINCT (ncid, partner_ncid)) AS BIGINT) AS links
FROM link_results WHERE ncid IS NOT NULL AND partner_ncid IS NOT NULL AND ncid <> {MARKER} AND partner_ncid <> {MARKER}
GROUP BY 1, 2
"""

STREAM_QUARANTINE_INBOX = f"""
WITH b AS (SELECT *, {' + '.join(f"CAST({a} IS NULL OR NOT {_IS_DIGEST.format(x=a)} AS INTEGER)" for a in ATTRIBUTES)} AS bad FROM encoded_inbox)
SELECT submission_id, owner_code, ncid, CASE WHEN ncid IS NULL THEN 'null_id' ELSE 'bad_digest' END AS reason,
  CAST(bad AS INTEGER) AS bad_columns, received_at
FROM b WHERE ncid IS NULL OR bad > 0
"""

STREAM_RESOLVE_ON_ARRIVAL = RESOLVE_ALL_PROJECTS

ENCODE_REQUESTS_BY_PROJECT = f"""
SELECT lower(project_name) AS project, count(*) AS requests, count(DISTINCT file_name) AS files,
  CAST(sum(budget) AS BIGINT) AS decoys
FROM ({REQUEST_DECOY_BUDGETS}) JOIN encode_requests USING (request_id) GROUP BY 1
"""

RELEASE_AUDIT = f"""
WITH l AS (SELECT lower(project_name) AS project, ncid, coalesce(partner_ncid = {MARKER}, false) AS decoy FROM link_results),
r AS (SELECT project, (SELECT bool_or(decoy) FROM l WHERE l.project = x.project AND l.ncid = x.ncid) AS paired,
        (SELECT bool_and(decoy) FROM l WHERE l.project = x.project AND l.ncid = x.ncid) AS decoys_only
      FROM ({RESOLVE_ALL_PROJECTS}) x)
SELECT p.project, count(r.project) AS released_rows, count(*) FILTER (WHERE paired) AS decoy_paired_rows,
  count(*) FILTER (WHERE decoys_only) AS decoy_only_rows
FROM (SELECT DISTINCT project FROM l) p LEFT JOIN r USING (project) GROUP BY 1
"""

OVERLAP_BY_OWNER_GROUP = f"""
WITH {_LATEST}, held AS (
  SELECT owner_code, {ATTRS} FROM latest WHERE ncid IS NOT NULL AND ncid <> {MARKER} AND {_complete(ATTRIBUTES)}
  UNION SELECT 'A', {ATTRS} FROM ({_encoded_clean('people_a')})
  UNION SELECT 'B', {ATTRS} FROM ({_encoded_clean('people_b')}))
SELECT owners, count(*) AS people
FROM (SELECT list_sort(list(DISTINCT owner_code)) AS owners FROM held GROUP BY {ATTRS}) GROUP BY owners
"""

_NEWEST = "(PARTITION BY ncid ORDER BY uploaded_at, file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
MERGE_UPLOADED_REGISTERS = f"""
WITH {PARSE_CTE},
n AS (SELECT DISTINCT ncid, {', '.join(f'last_value({a} IGNORE NULLS) OVER {_NEWEST} AS {a}' for a in ATTRIBUTES)} FROM parsed WHERE ncid IS NOT NULL),
f AS (SELECT ncid, count(DISTINCT file_name) AS files, max(uploaded_at) AS last_uploaded FROM parsed GROUP BY ncid)
SELECT n.*, files, last_uploaded FROM n JOIN f USING (ncid)
"""

LINK_PARTNER_SUBMISSIONS = f"""
WITH {_LATEST}, r AS (SELECT * FROM latest WHERE ncid <> {MARKER})
SELECT DISTINCT a.owner_code, a.ncid, b.owner_code AS partner_code, b.ncid AS partner_ncid
FROM r a JOIN r b ON a.owner_code <> b.owner_code AND {_JOIN_ALL}
"""

_AGREEING = " + ".join(f"CAST(a.{c} = b.{c} AS INTEGER)" for c in ATTRIBUTES)
_FIVE_OF_SIX = " UNION ALL ".join(
    f"SELECT a.ncid AS ncid_a, b.ncid AS ncid_b, {_AGREEING} AS n FROM a JOIN b ON "
    + " AND ".join(f"a.{c} = b.{c}" for c in ATTRIBUTES if c != left_out)
    for left_out in ATTRIBUTES
)
BEST_MATCH_LINKS = f"""
WITH a AS ({_encoded_clean('people_a')}), b AS ({_encoded_clean('people_b')}),
c AS (SELECT ncid_a, ncid_b, max(n) AS agreeing FROM ({_FIVE_OF_SIX}) GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY ncid_a ORDER BY agreeing DESC) AS ra, rank() OVER (PARTITION BY ncid_b ORDER BY agreeing DESC) AS rb,
  count(*) OVER (PARTITION BY ncid_a, agreeing) AS na, count(*) OVER (PARTITION BY ncid_b, agreeing) AS nb FROM c)
SELECT ncid_a, ncid_b, CAST(agreeing AS INTEGER) AS agreeing FROM r WHERE ra = 1 AND rb = 1 AND na = 1 AND nb = 1
"""

_SITE_CTE = (PARSE_CTE + ", " + _CHECKS.split(HEADERS_CTE + ",", 1)[1]).replace("upload_lines", "site_lines").replace("encode_requests", "site_requests")
RELEASE_REQUESTED_SITE_FILES = f"""
WITH {_SITE_CTE},
s AS (SELECT *, lower(project_name) AS project, list_filter(fc, lambda c: list_contains(columns, c) AND c <> matching_field) AS attributes FROM v
  WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY lower(project_name), file_name ORDER BY requested_at DESC, request_id DESC) = 1),
x AS (SELECT s.project, s.file_name, CAST(ok.line_no AS INTEGER) AS line_no, s.request_id, ok.vals[list_position(ok.header, s.matching_field)] AS id,
  s.attributes, list_transform(s.attributes, lambda c: ok.vals[list_position(ok.header, c)]) AS cells FROM s JOIN ok USING (file_name))
SELECT project, file_name, line_no, request_id, id, attributes, list_transform(cells, lambda u: {dig('u')}) AS digests FROM x
WHERE id <> {MARKER} AND len(list_filter(cells, lambda u: u IS NULL)) = 0
AND EXISTS (SELECT 1 FROM link_results l WHERE lower(l.project_name) = x.project AND l.ncid = x.id)
"""

RELEASE_AS_LINKED = f"""
WITH versions AS (
  SELECT v.*, l.uploaded_at FROM ({ENCODE_INCREMENTAL_UPLOADS}) v
  JOIN (SELECT DISTINCT file_name, line_no, uploaded_at FROM upload_lines) l USING (file_name, line_no)),
links AS (
  SELECT DISTINCT lower(project_name) AS project, ncid, received_at AS linked_at FROM link_results
  WHERE ncid <> '{DECOY_MARKER}')
SELECT project, ncid, linked_at, uploaded_at, file_name, line_no, {', '.join(ATTRIBUTES)}
FROM links JOIN versions USING (ncid) WHERE uploaded_at <= linked_at
QUALIFY row_number() OVER (
  PARTITION BY project, ncid, linked_at ORDER BY uploaded_at DESC, file_name DESC, line_no DESC) = 1
"""

LINK_ARRIVING_SUBMISSIONS = f"""
SELECT x.owner_code, x.ncid, y.owner_code AS partner_code, y.ncid AS partner_ncid,
  min(greatest(x.received_at, y.received_at)) AS linked_at
FROM encoded_inbox x JOIN encoded_inbox y ON x.owner_code < y.owner_code
  AND {' AND '.join(f'x.{a} = y.{a}' for a in ATTRIBUTES)}
WHERE x.ncid <> '{DECOY_MARKER}' AND y.ncid <> '{DECOY_MARKER}'
GROUP BY ALL
"""
