"""Reference SQL for the named jobs, written for DuckDB over the same tables.

Each constant states in plain SQL what one job returns, written from the job's
definition rather than from its Spark code, so the two can be compared row for row.
Tables are views under their own names (``lab_ledger``, ``form_design``, ...).
Only jobs whose result is fully determined have an entry.
"""

from __future__ import annotations

# Feed patient ids compare trimmed and left-padded with zeros to 7 characters;
# enrolment ids also lose their dashes first.
_FEED_PID = "lpad(trim({c}), CAST(greatest(7, length(trim({c}))) AS INTEGER), '0')"
_ENROL_PID = "lpad(trim(replace({c}, '-', '')), CAST(greatest(7, length(trim(replace({c}, '-', '')))) AS INTEGER), '0')"

# Settings of the controls table, in column order.
_SETTINGS = (
    "stop", "load_other", "review", "name_is_analyte", "find_visit", "allow_repeat",
    "use_qualifier", "date_check", "pre_offset", "off_offset", "use_enrolment", "map_version",
)


def _inherit(s: str) -> str:
    if s == "stop":
        return "coalesce(o.stop, false) AS stop"
    if s == "find_visit":
        return "coalesce(o.find_visit, true) AS find_visit"
    return f"coalesce(o.{s}, d.{s}, b.{s}) AS {s}"


_EFFECTIVE = f"""
SELECT o.study, o.laboratory, {", ".join(_inherit(s) for s in _SETTINGS)}
FROM (SELECT DISTINCT study, laboratory, {", ".join(_SETTINGS)} FROM study_controls
      WHERE study <> 'ALL' AND study IN (SELECT study FROM enrolments)) o
LEFT JOIN (SELECT DISTINCT laboratory, {", ".join(_SETTINGS)} FROM study_controls WHERE study = 'ALL') d
  ON d.laboratory = o.laboratory
LEFT JOIN (SELECT DISTINCT {", ".join(_SETTINGS)} FROM study_controls
           WHERE study = 'ALL' AND laboratory = 'CDW') b ON TRUE
UNION ALL
SELECT s.study, d.laboratory, {", ".join("d." + s for s in _SETTINGS)}
FROM (SELECT DISTINCT study FROM enrolments WHERE study <> 'ALL') s
CROSS JOIN (SELECT DISTINCT laboratory, {", ".join(_SETTINGS)} FROM study_controls WHERE study = 'ALL') d
WHERE s.study NOT IN (SELECT study FROM study_controls)
"""

_FLAT = """
SELECT study, panel, subset, analyte, visit,
       min(default_repeat) AS default_repeat, min(display_order) AS display_order,
       min(visit_order) AS visit_order
FROM form_design
WHERE book_default AND book_active AND form_active AND question_type = 'LAB TEST'
  AND default_repeat IS NOT NULL
GROUP BY study, panel, subset, analyte, visit
"""

_ANALYTES = """
SELECT DISTINCT question AS value FROM form_design
WHERE question_type = 'LAB TEST' AND NOT question_retired AND question <> 'LPARM'
  AND NOT starts_with(question, 'LAB_')
"""

_UNITS = "SELECT DISTINCT preferred AS value FROM unit_map WHERE preferred IS NOT NULL"

_CROSSWALK = """
SELECT DISTINCT a.test_id, b.test_id AS via_test_id, b.map_version, b.analyte
FROM test_map a JOIN test_map b
  ON a.ec_id = b.ec_id AND a.test_id <> b.test_id
WHERE a.laboratory = 'CDW' AND b.laboratory = 'CDW' AND a.ec_id IS NOT NULL
  AND b.analyte IS NOT NULL
"""

_NEW = "(SELECT * FROM lab_ledger WHERE status = 'N')"

EFFECTIVE_CONTROLS = _EFFECTIVE

FLATTEN_DESIGN = _FLAT

LAB_VOCABULARIES = f"""
SELECT 'ANALYTE' AS kind, value FROM ({_ANALYTES})
UNION ALL
SELECT 'UNIT' AS kind, value FROM ({_UNITS})
"""

CURRENT_ANSWERS = """
SELECT p.study, p.position, p.panel, a.question,
       CASE WHEN count(*) = 1 THEN min(a.value) END AS value,
       count(*) AS answers, count(*) > 1 AS conflict
FROM stored_answers a JOIN stored_panels p ON p.document_id = a.document_id
WHERE a.end_ts IS NULL AND p.end_ts IS NULL AND trim(a.value) <> ''
GROUP BY p.study, p.position, p.panel, a.question
"""

BUILD_ROSTER = """
WITH c AS (
  SELECT study, position, trim(replace(patient_id, '-', '')) AS patient_id, laboratory, institution
  FROM enrolments WHERE institution LIKE '%MHC%'),
k AS (SELECT * FROM c WHERE NOT regexp_matches(patient_id, '[A-Za-z./ ]')),
dup AS (SELECT patient_id FROM k GROUP BY study, position, patient_id HAVING count(*) > 1)
SELECT study, position, patient_id, laboratory, min(institution) AS institution
FROM k WHERE patient_id NOT IN (SELECT patient_id FROM dup)
GROUP BY study, position, patient_id, laboratory
"""

REPEAT_ENROLMENTS = r"""
SELECT study, regexp_replace(patient_id, '[\s-]', '', 'g') AS patient_id, count(*) AS enrolments
FROM enrolments GROUP BY 1, 2 HAVING count(*) > 1
"""

ENROLMENT_WINDOWS = """
SELECT study, position, min(prestudy_date) AS prestudy_date, min(enrol_date) AS enrol_date,
       min(offstudy_date) AS offstudy_date
FROM enrolments GROUP BY study, position
"""

ASSIGN_STUDY = f"""
SELECT record_id, study, position FROM (
  SELECT l.record_id, e.study, e.position,
         row_number() OVER (PARTITION BY l.record_id ORDER BY e.study NULLS LAST, e.position NULLS LAST) AS rn
  FROM lab_ledger l
  LEFT JOIN (SELECT {_ENROL_PID.format(c="patient_id")} AS pid, laboratory, study, position FROM enrolments) e
    ON e.pid = {_FEED_PID.format(c="l.patient_id")} AND e.laboratory = l.laboratory
  WHERE l.study IS NULL OR l.position IS NULL)
WHERE rn = 1
"""

FAN_OUT_ENROLMENTS = f"""
SELECT DISTINCT l.record_id AS source_record_id, e.study, e.position, 'N' AS status
FROM lab_ledger l
JOIN (SELECT DISTINCT {_ENROL_PID.format(c="patient_id")} AS pid, laboratory, study, position FROM enrolments) e
  ON e.pid = {_FEED_PID.format(c="l.patient_id")} AND e.laboratory = l.laboratory
WHERE l.study IS NOT NULL AND l.position IS NOT NULL
  AND NOT (e.study = l.study AND e.position = l.position)
  AND NOT EXISTS (
    SELECT 1 FROM lab_ledger m
    WHERE m.study = e.study AND m.position = e.position
      AND m.sample_ts IS NOT DISTINCT FROM l.sample_ts
      AND m.test_id IS NOT DISTINCT FROM l.test_id
      AND m.result IS NOT DISTINCT FROM l.result)
"""

CHECK_STUDY_OPEN = f"""
SELECT l.record_id,
       CASE WHEN e.study IS NULL THEN 'Laboratory "' || coalesce(l.laboratory, '') || '" not defined for study.'
            ELSE 'Study is no longer loading labs.' END AS reason
FROM {_NEW} l LEFT JOIN ({_EFFECTIVE}) e ON e.study = l.study AND e.laboratory = l.laboratory
WHERE e.study IS NULL
   OR EXISTS (SELECT 1 FROM study_controls s
              WHERE s.study = l.study AND s.laboratory = l.laboratory AND s.stop)
"""

CLEAN_AND_BOUND = f"""
SELECT record_id,
       CASE WHEN length(trim(result)) > 20 THEN 'RESULT has length greater than 20 characters.'
            ELSE 'NORMAL_VALUE to Long (> 30)' END AS reason
FROM {_NEW} l WHERE length(trim(result)) > 20 OR length(trim(normal_range)) > 30
"""

CHECK_REPEAT_ENROLMENT = rf"""
SELECT l.record_id, 'Study does not allow Patient on Study more than once.' AS reason
FROM {_NEW} l
JOIN ({_EFFECTIVE}) e ON e.study = l.study AND e.laboratory = l.laboratory
JOIN (SELECT study, lpad(regexp_replace(patient_id, '[\s-]', '', 'g'), 7, '0') AS pid
      FROM enrolments GROUP BY 1, 2 HAVING count(*) > 1) r
  ON r.study = l.study AND r.pid = lpad(regexp_replace(l.patient_id, '[\s-]', '', 'g'), 7, '0')
WHERE e.allow_repeat = false
"""

CHECK_REQUIRED = f"""
SELECT record_id,
       CASE WHEN position IS NULL OR trim(position) = '' THEN 'Patient not on-study'
            WHEN result IS NULL OR trim(result) = '' THEN 'Lab Result is null'
            ELSE 'Sample Date/Time is Null' END AS reason
FROM {_NEW} l
WHERE position IS NULL OR trim(position) = '' OR result IS NULL OR trim(result) = '' OR sample_ts IS NULL
"""

CHECK_BLOCKLISTS = f"""
SELECT record_id,
       CASE WHEN upper(trim(result)) IN ('DUPLICATE TEST', 'SEE BELOW', 'SEE NOTE', 'SEE COMMENT')
            THEN 'Lab Result is invalid' ELSE 'Lab Test is invalid' END AS reason
FROM {_NEW} l
WHERE upper(trim(result)) IN ('DUPLICATE TEST', 'SEE BELOW', 'SEE NOTE', 'SEE COMMENT')
   OR upper(trim(test_name)) IN ('.', 'TEMPERATURE')
"""

CHECK_DATE_WINDOW = f"""
SELECT record_id, reason FROM (
  SELECT l.record_id,
    CASE
      WHEN e.date_check IN ('PRE', 'BOTH') AND coalesce(w.prestudy_date,
           CASE WHEN e.use_enrolment THEN w.enrol_date END) IS NULL
        THEN 'PreStudy Lab Date is NULL.'
      WHEN e.date_check IN ('PRE', 'BOTH') AND e.pre_offset IS NOT NULL
           AND CAST(l.sample_ts AS DATE) < coalesce(w.prestudy_date,
               CASE WHEN e.use_enrolment THEN w.enrol_date END) + e.pre_offset
        THEN 'Lab Sample Date is less than PreStudy Lab Date + Offset'
      WHEN e.date_check IN ('OFF', 'BOTH') AND w.offstudy_date IS NOT NULL AND e.off_offset IS NOT NULL
           AND CAST(l.sample_ts AS DATE) > w.offstudy_date + e.off_offset
        THEN 'Lab Sample Date is more than ' || e.off_offset || ' days after Off Study Date'
    END AS reason
  FROM {_NEW} l
  JOIN ({_EFFECTIVE}) e ON e.study = l.study AND e.laboratory = l.laboratory
  JOIN ({ENROLMENT_WINDOWS}) w ON w.study = l.study AND w.position = l.position
  WHERE l.sample_ts IS NOT NULL)
WHERE reason IS NOT NULL
"""

CHECK_ANALYTE_KNOWN = f"""
SELECT record_id, 'Mapped OC_LAB_QUESTION not a valid OC Question' AS reason
FROM {_NEW} l WHERE analyte IS NOT NULL AND analyte NOT IN ({_ANALYTES})
"""

TEST_CROSSWALK = _CROSSWALK

COUNT_MAPPINGS = f"""
WITH g AS (SELECT test_id, laboratory, map_version, count(DISTINCT analyte) AS direct
           FROM test_map GROUP BY test_id, laboratory, map_version),
c AS (SELECT test_id, map_version, count(DISTINCT analyte) AS n FROM ({_CROSSWALK}) GROUP BY 1, 2)
SELECT g.test_id, g.laboratory, g.map_version, g.direct,
       CASE WHEN g.laboratory = 'CDW' AND g.direct = 0 THEN coalesce(c.n, 0) ELSE 0 END AS via_crosswalk
FROM g LEFT JOIN c ON c.test_id = g.test_id AND c.map_version = g.map_version
"""

CHECK_DOUBLE_MAPPED = f"""
WITH dm AS (
  SELECT test_id, laboratory FROM test_map WHERE test_id NOT IN ('NONE', 'unknown')
  GROUP BY test_id, laboratory, map_version HAVING count(DISTINCT analyte) > 1
  UNION
  SELECT test_id, 'CDW' FROM ({_CROSSWALK}) WHERE test_id NOT IN ('NONE', 'unknown')
  GROUP BY test_id, map_version HAVING count(DISTINCT analyte) > 1)
SELECT l.record_id, 'Lab Test Component ID (' || l.test_id || ') is double-mapped.' AS reason
FROM {_NEW} l
WHERE EXISTS (SELECT 1 FROM dm WHERE dm.test_id = l.test_id AND dm.laboratory = l.laboratory)
"""

MAP_ANALYTES = f"""
WITH n AS (
  SELECT l.record_id, l.test_id, l.test_name, l.analyte, upper(l.laboratory) AS lab,
         e.study AS e_study, e.name_is_analyte, e.map_version AS ver
  FROM {_NEW} l LEFT JOIN ({_EFFECTIVE}) e ON e.study = l.study AND e.laboratory = l.laboratory),
dv AS (SELECT test_id, laboratory, map_version, count(DISTINCT analyte) AS n, min(analyte) AS a
       FROM test_map WHERE analyte IS NOT NULL GROUP BY 1, 2, 3),
du AS (SELECT test_id, laboratory, count(DISTINCT analyte) AS n, min(analyte) AS a
       FROM test_map WHERE analyte IS NOT NULL GROUP BY 1, 2),
cv AS (SELECT test_id, map_version, count(DISTINCT analyte) AS n, min(analyte) AS a
       FROM ({_CROSSWALK}) GROUP BY 1, 2)
SELECT n.record_id,
  CASE
    WHEN n.e_study IS NULL THEN n.analyte
    WHEN n.name_is_analyte THEN left(n.test_name, 20)
    WHEN n.lab = 'CDW' THEN CASE WHEN dv.n = 1 THEN dv.a WHEN dv.n IS NULL AND cv.n = 1 THEN cv.a END
    WHEN n.lab = 'OBS' THEN CASE WHEN dv.n = 1 THEN dv.a END
    WHEN n.lab IN ('NETTRIALS', 'PARTNER') THEN CASE WHEN du.n = 1 THEN du.a END
  END AS analyte
FROM n
LEFT JOIN dv ON dv.test_id = n.test_id AND dv.laboratory = n.lab AND dv.map_version = n.ver
LEFT JOIN du ON du.test_id = n.test_id AND du.laboratory = n.lab
LEFT JOIN cv ON cv.test_id = n.test_id AND cv.map_version = n.ver
"""

CHECK_SINGLE_PANEL = f"""
SELECT l.record_id, 'OC_Lab_Question on more than one Panel' AS reason
FROM {_NEW} l
JOIN (SELECT study, analyte, count(DISTINCT panel || chr(1) || subset) AS n FROM ({_FLAT}) GROUP BY 1, 2) p
  ON p.study = l.study AND p.analyte = l.analyte
WHERE p.n > 1
"""

PLACE_ON_PANEL = f"""
WITH fd AS ({_FLAT}),
one AS (SELECT study, analyte, min(panel) AS panel, min(subset) AS subset FROM fd
        GROUP BY study, analyte HAVING count(DISTINCT panel || chr(1) || subset) = 1),
fv AS (SELECT study, panel, subset, analyte, visit FROM (
         SELECT *, row_number() OVER (PARTITION BY study, panel, subset, analyte ORDER BY visit_order, visit) AS rn
         FROM fd) WHERE rn = 1)
SELECT l.record_id, one.panel, one.subset,
       CASE WHEN e.find_visit = false THEN l.visit ELSE fv.visit END AS visit
FROM {_NEW} l
JOIN one ON one.study = l.study AND one.analyte = l.analyte
JOIN fv ON fv.study = one.study AND fv.panel = one.panel AND fv.subset = one.subset AND fv.analyte = one.analyte
LEFT JOIN ({_EFFECTIVE}) e ON e.study = l.study AND e.laboratory = l.laboratory
"""

ROUTE_OTHER_LABS = f"""
SELECT l.record_id,
       CASE WHEN e.load_other THEN 'LAB_ALL' END AS panel,
       CASE WHEN e.load_other THEN 'LABA' END AS subset,
       CASE WHEN e.load_other THEN 'OTHER LABS' END AS visit,
       CASE WHEN e.load_other THEN NULL
            ELSE 'Study/Lab ' || coalesce(l.study, '') || '/' || coalesce(l.laboratory, '')
                 || ' does not load "Other Labs".' END AS reason
FROM {_NEW} l LEFT JOIN ({_EFFECTIVE}) e ON e.study = l.study AND e.laboratory = l.laboratory
WHERE l.analyte IS NOT NULL AND l.panel IS NULL
"""

CHECK_MAPPED = f"""
SELECT record_id,
       CASE WHEN analyte IS NULL THEN 'Lab Test is unmapped' ELSE 'Invalid OC question used in mapping' END AS reason
FROM {_NEW} l
WHERE analyte IS NULL
   OR (panel IS NOT NULL AND panel <> 'LAB_ALL'
       AND NOT EXISTS (SELECT 1 FROM ({_FLAT}) f
                       WHERE f.study = l.study AND f.panel = l.panel AND f.analyte = l.analyte))
"""

CHECK_FORM = f"""
WITH f AS (
  SELECT study, panel, subset,
         count(DISTINCT CASE WHEN book_active AND form_active THEN form END) AS nforms,
         bool_or(form_active AND form_needs_time) AS needs_time,
         bool_or(form_active AND book_active) AS has_active
  FROM form_design GROUP BY study, panel, subset)
SELECT record_id, reason FROM (
  SELECT l.record_id,
         CASE WHEN coalesce(f.nforms, 0) > 1 THEN 'Lab Panel and Subset have Multiple DCIs'
              WHEN coalesce(f.needs_time, false) THEN 'DCI requires time'
              WHEN NOT coalesce(f.has_active, false) THEN 'No Active DCI BOOK for Study' END AS reason
  FROM {_NEW} l LEFT JOIN f ON f.study = l.study AND f.panel = l.panel AND f.subset = l.subset)
WHERE reason IS NOT NULL
"""

CHECK_UNIT = f"""
SELECT record_id, 'Invalid Unit of Measure' AS reason
FROM {_NEW} l WHERE trim(unit) <> '' AND trim(unit) NOT IN ({_UNITS})
"""

CHECK_QUALIFIER = f"""
SELECT l.record_id, 'Invalid Qualifying Value' AS reason
FROM {_NEW} l JOIN ({_EFFECTIVE}) e ON e.study = l.study AND e.laboratory = l.laboratory
WHERE e.use_qualifier
  AND NOT EXISTS (SELECT 1 FROM form_design d
                  WHERE d.study = l.study AND d.panel = l.panel AND d.qualifier IS NOT NULL
                    AND d.qualifier = l.qualifying_value)
"""

NORMALIZE_UNITS = """
WITH m AS (SELECT laboratory, upper(trim(source)) AS s, count(DISTINCT preferred) AS n, min(preferred) AS p
           FROM unit_map GROUP BY 1, 2)
SELECT l.record_id, CASE WHEN m.n = 1 THEN m.p ELSE trim(l.unit) END AS unit,
       coalesce(m.n > 1, false) AS conflict
FROM lab_ledger l LEFT JOIN m ON m.laboratory = l.laboratory AND m.s = upper(trim(l.unit))
"""

CLONE_UNIT_MAP = """
SELECT DISTINCT source, preferred, 'PARTNER' AS laboratory FROM unit_map u
WHERE laboratory = 'CDW'
  AND NOT EXISTS (SELECT 1 FROM unit_map t
                  WHERE t.laboratory = 'PARTNER' AND t.source = u.source AND t.preferred = u.preferred)
"""

AUDIT_DESIGN = f"""
WITH d AS (SELECT * FROM form_design WHERE book_active AND NOT question_retired)
SELECT study, book, analyte AS name, 'PLACED_TWICE' AS issue FROM d WHERE analyte IS NOT NULL
GROUP BY study, book, analyte HAVING count(DISTINCT panel || chr(1) || subset) > 1
UNION
SELECT DISTINCT study, book, question AS name, 'UNKNOWN_ANALYTE' AS issue FROM d
WHERE question_type = 'LAB TEST' AND question NOT IN ({_ANALYTES})
"""

DISCOVER_OBSERVED_TESTS = """
SELECT test_id, test_name, test_code, unit, "range",
       min(try_strptime(report_date, '%Y-%m-%d %H:%M:%S')) AS first_report,
       max(try_strptime(report_date, '%Y-%m-%d %H:%M:%S')) AS last_report,
       count(*) AS observations
FROM lab_observations GROUP BY test_id, test_name, test_code, unit, "range"
"""

SEED_TEST_MAP = """
WITH v AS (SELECT DISTINCT map_version FROM test_map WHERE laboratory = 'OBS' AND map_version IS NOT NULL),
o AS (SELECT test_id, min(test_name) AS test_name FROM lab_observations GROUP BY test_id)
SELECT o.test_id, 'OBS' AS laboratory, v.map_version, o.test_name, CAST(NULL AS VARCHAR) AS analyte
FROM o CROSS JOIN v
WHERE NOT EXISTS (SELECT 1 FROM test_map t
                  WHERE t.test_id = o.test_id AND t.laboratory = 'OBS' AND t.map_version = v.map_version)
"""

MARK_LOADED_DUPLICATES = """
WITH r AS (SELECT * FROM lab_ledger WHERE status IN ('N', 'D') AND study IS NOT NULL AND position IS NOT NULL
             AND sample_ts IS NOT NULL AND analyte IS NOT NULL),
h AS (SELECT * FROM lab_ledger WHERE status IN ('C', 'U', 'L'))
SELECT r.record_id, 'X' AS status, min(h.record_id) AS match_id
FROM r JOIN h ON r.study = h.study AND r.position = h.position AND r.sample_ts = h.sample_ts
  AND r.analyte = h.analyte AND r.result = h.result AND r.unit IS NOT DISTINCT FROM h.unit
GROUP BY r.record_id
"""

MARK_BATCH_DUPLICATES = """
WITH r AS (SELECT record_id, study, position, sample_ts, analyte, result FROM lab_ledger
           WHERE status IN ('N', 'D') AND study IS NOT NULL AND position IS NOT NULL
             AND sample_ts IS NOT NULL AND analyte IS NOT NULL),
g AS (SELECT *, min(record_id) OVER (PARTITION BY study, position, sample_ts, analyte, result) AS survivor
      FROM r WHERE result IS NOT NULL)
SELECT record_id, 'X' AS status, survivor AS survivor_id FROM g WHERE record_id <> survivor
"""

ROUTE_FOR_REVIEW = f"""
WITH a AS (SELECT DISTINCT study, position, sample_ts, test_name FROM lab_ledger WHERE status = 'A'),
lo AS (SELECT DISTINCT study, position, sample_ts, test_name FROM lab_ledger WHERE status = 'L')
SELECT l.record_id,
  CASE WHEN a.study IS NOT NULL THEN 'A'
       WHEN lo.study IS NOT NULL THEN 'L'
       WHEN l.status = 'N' THEN CASE WHEN e.review THEN 'R' WHEN NOT e.review THEN 'L' ELSE 'E' END
       ELSE l.status END AS status
FROM lab_ledger l
LEFT JOIN a ON a.study = l.study AND a.position = l.position AND a.sample_ts = l.sample_ts
  AND a.test_name = l.test_name
LEFT JOIN lo ON lo.study = l.study AND lo.position = l.position AND lo.sample_ts = l.sample_ts
  AND lo.test_name = l.test_name
LEFT JOIN ({_EFFECTIVE}) e ON e.study = l.study AND e.laboratory = l.laboratory
WHERE l.status IN ('N', 'D', 'R')
"""

CLASSIFY_CHANGES = """
WITH l AS (SELECT * FROM lab_ledger WHERE status = 'L'),
cur AS (SELECT DISTINCT study, position, panel, subset, sample_ts FROM stored_panels WHERE end_ts IS NULL),
del AS (SELECT DISTINCT p.study, p.position, p.panel, p.subset, p.sample_ts FROM stored_panels p
        WHERE p.end_ts IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM stored_panels q
                          WHERE q.study = p.study AND q.position = p.position AND q.visit = p.visit
                            AND q.slot = p.slot AND (q.end_ts IS NULL OR q.end_ts > p.end_ts))),
c AS (SELECT l.record_id, l.source_id, l.analyte, l.study, l.position, l.panel, l.subset, l.sample_ts,
        CASE WHEN cur.study IS NOT NULL THEN 'W' WHEN del.study IS NOT NULL THEN 'S' END AS st
      FROM l
      LEFT JOIN cur ON cur.study = l.study AND cur.position = l.position AND cur.panel = l.panel
        AND cur.subset = l.subset AND cur.sample_ts = l.sample_ts
      LEFT JOIN del ON del.study = l.study AND del.position = l.position AND del.panel = l.panel
        AND del.subset = l.subset AND del.sample_ts = l.sample_ts)
SELECT record_id, st AS status FROM c WHERE st = 'W'
UNION ALL
SELECT record_id, CASE WHEN row_number() OVER (
         PARTITION BY study, position, panel, subset, sample_ts, analyte ORDER BY source_id, record_id) = 1
       THEN 'S' ELSE 'D' END AS status
FROM c WHERE st = 'S'
"""

SEQUENCE_CORRECTIONS = """
SELECT record_id, CAST(row_number() OVER w AS INTEGER) AS wave, lag(record_id) OVER w AS predecessor_id,
       CASE WHEN row_number() OVER w = 1 THEN 'N' ELSE 'D' END AS status
FROM lab_ledger
WHERE status = 'N' AND study IS NOT NULL AND position IS NOT NULL AND sample_ts IS NOT NULL
  AND analyte IS NOT NULL
WINDOW w AS (PARTITION BY study, position, sample_ts, analyte ORDER BY record_id)
UNION ALL
SELECT record_id, 1 AS wave, CAST(NULL AS BIGINT) AS predecessor_id, 'N' AS status
FROM lab_ledger
WHERE status = 'N' AND (study IS NULL OR position IS NULL OR sample_ts IS NULL OR analyte IS NULL)
"""

PLAN_UPDATE_WAVES = """
WITH g AS (SELECT * FROM lab_ledger WHERE study IS NOT NULL AND position IS NOT NULL AND visit IS NOT NULL
             AND sample_ts IS NOT NULL),
held AS (SELECT DISTINCT study, position, visit, sample_ts FROM g WHERE status IN ('L', 'S')),
c AS (SELECT g.*, row_number() OVER (PARTITION BY g.study, g.position, g.visit, g.sample_ts
                                     ORDER BY g.source_id, g.record_id) AS rn
      FROM g WHERE g.status IN ('W', 'D')
        AND NOT EXISTS (SELECT 1 FROM held h WHERE h.study = g.study AND h.position = g.position
                          AND h.visit = g.visit AND h.sample_ts = g.sample_ts))
SELECT record_id, study, position, visit, sample_ts FROM c WHERE rn = 1
"""

RESOLVE_DOCUMENT_SLOT = """
WITH r AS (SELECT * FROM lab_ledger WHERE status IN ('W', 'S', 'D')),
m AS (SELECT r.record_id, p.visit, p.slot,
             row_number() OVER (PARTITION BY r.record_id
                                ORDER BY (p.end_ts IS NULL) DESC, p.end_ts DESC, p.document_id DESC) AS rn
      FROM r JOIN stored_panels p ON p.study = r.study AND p.position = r.position AND p.panel = r.panel
        AND p.subset = r.subset AND p.sample_ts = r.sample_ts)
SELECT r.record_id, m.visit, m.slot,
       CASE WHEN m.record_id IS NULL THEN 'Update Record missing its Event and Subevent' END AS reason
FROM r LEFT JOIN m ON m.record_id = r.record_id AND m.rn = 1
"""

ALLOCATE_VISITS = f"""
WITH gv AS (SELECT study, panel, subset, visit, min(visit_order) AS vo FROM ({_FLAT}) GROUP BY 1, 2, 3, 4),
r AS (SELECT l.* FROM lab_ledger l JOIN ({_EFFECTIVE}) e ON e.study = l.study AND e.laboratory = l.laboratory
      WHERE l.status = 'L' AND l.panel IS NOT NULL AND l.subset IS NOT NULL AND e.find_visit),
times AS (SELECT DISTINCT study, position, panel, subset, sample_ts FROM r),
cur AS (SELECT study, position, panel, subset, sample_ts, min(visit) AS v FROM stored_panels
        WHERE end_ts IS NULL GROUP BY 1, 2, 3, 4, 5),
ended AS (SELECT study, position, panel, subset, sample_ts, visit FROM (
            SELECT p.*, row_number() OVER (PARTITION BY p.study, p.position, p.panel, p.subset, p.sample_ts
                                           ORDER BY gv.vo NULLS LAST, p.visit) AS rn
            FROM stored_panels p LEFT JOIN gv ON gv.study = p.study AND gv.panel = p.panel
              AND gv.subset = p.subset AND gv.visit = p.visit
            WHERE p.end_ts IS NOT NULL) WHERE rn = 1),
reuse AS (SELECT t.*, coalesce(c.v, e.visit) AS rv FROM times t
          LEFT JOIN cur c ON c.study = t.study AND c.position IS NOT DISTINCT FROM t.position AND c.panel = t.panel
            AND c.subset = t.subset AND c.sample_ts = t.sample_ts
          LEFT JOIN ended e ON e.study = t.study AND e.position IS NOT DISTINCT FROM t.position AND e.panel = t.panel
            AND e.subset = t.subset AND e.sample_ts = t.sample_ts),
fresh AS (SELECT *, row_number() OVER (PARTITION BY study, position, panel, subset ORDER BY sample_ts) AS k
          FROM reuse WHERE rv IS NULL),
groups AS (SELECT DISTINCT study, position, panel, subset FROM fresh),
room AS (SELECT g.study, g.position, g.panel, g.subset, gv.visit, gv.vo,
                coalesce((SELECT max(p.slot) FROM stored_panels p WHERE p.study = g.study
                            AND p.position IS NOT DISTINCT FROM g.position AND p.panel = g.panel AND p.subset = g.subset
                            AND p.visit = gv.visit), 0) AS top
         FROM groups g JOIN gv ON gv.study = g.study AND gv.panel = g.panel AND gv.subset = g.subset),
cum AS (SELECT *, greatest(95 - top, 0) AS cap,
               coalesce(sum(greatest(95 - top, 0)) OVER (PARTITION BY study, position, panel, subset
                 ORDER BY vo, visit ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
        FROM room),
placed AS (SELECT f.study, f.position, f.panel, f.subset, f.sample_ts, c.visit,
                  CAST(c.top + (f.k - c.before) AS INTEGER) AS slot
           FROM fresh f LEFT JOIN cum c ON c.study = f.study AND c.position IS NOT DISTINCT FROM f.position
             AND c.panel = f.panel AND c.subset = f.subset AND f.k > c.before AND f.k <= c.before + c.cap),
outcome AS (SELECT study, position, panel, subset, sample_ts, rv AS visit, CAST(NULL AS INTEGER) AS slot
            FROM reuse WHERE rv IS NOT NULL
            UNION ALL SELECT * FROM placed)
SELECT r.record_id, o.visit, o.slot,
       CASE WHEN o.visit IS NULL THEN 'E' ELSE 'L' END AS status,
       CASE WHEN o.visit IS NULL THEN 'SubEvent Has Reached 95+.  Lab Not Loaded.' END AS reason
FROM r JOIN outcome o ON o.study = r.study AND o.position IS NOT DISTINCT FROM r.position AND o.panel = r.panel
  AND o.subset = r.subset AND o.sample_ts IS NOT DISTINCT FROM r.sample_ts
"""

RECONCILE_LOADED = """
WITH cp AS (SELECT * FROM stored_panels WHERE end_ts IS NULL),
ca AS (SELECT * FROM stored_answers WHERE end_ts IS NULL),
ok AS (SELECT DISTINCT l.record_id FROM lab_ledger l
       JOIN cp ON cp.study = l.study AND cp.position = l.position AND cp.panel = l.panel
         AND cp.subset = l.subset AND cp.sample_ts = l.sample_ts
       JOIN ca nm ON nm.document_id = cp.document_id AND nm.question = 'LPARM' AND nm.value = l.analyte
       JOIN ca val ON val.document_id = cp.document_id AND val.question = 'LVALUE'
         AND val."repeat" = nm."repeat" AND val.value = l.result
       WHERE l.status IN ('L', 'S', 'W', 'D'))
SELECT l.record_id, CASE WHEN l.status IN ('L', 'S') THEN 'C' ELSE 'U' END AS status
FROM lab_ledger l JOIN ok ON ok.record_id = l.record_id
"""

PATIENT_TRACE = """
WITH l AS (SELECT * FROM lab_ledger WHERE trim(patient_id) = '1000001'),
cp AS (SELECT * FROM stored_panels WHERE end_ts IS NULL),
ca AS (SELECT * FROM stored_answers WHERE end_ts IS NULL),
v AS (SELECT l.record_id, val.value FROM l
      JOIN cp ON cp.study = l.study AND cp.position = l.position AND cp.panel = l.panel
        AND cp.subset = l.subset AND cp.sample_ts = l.sample_ts
      JOIN ca nm ON nm.document_id = cp.document_id AND nm.question = 'LPARM' AND nm.value = l.analyte
      JOIN ca val ON val.document_id = cp.document_id AND val.question = 'LVALUE' AND val."repeat" = nm."repeat")
SELECT l.record_id, l.status, l.reason,
       CASE WHEN count(v.record_id) = 1 THEN min(v.value) END AS stored_value
FROM l LEFT JOIN v ON v.record_id = l.record_id
GROUP BY l.record_id, l.status, l.reason
"""

WORK_QUEUE = """
WITH f AS (SELECT study, panel, min(form) AS form FROM form_design
           WHERE book_default AND book_active AND form_active GROUP BY study, panel)
SELECT l.record_id, l.study, l.position, f.form
FROM lab_ledger l LEFT JOIN f ON f.study = l.study AND f.panel = l.panel
WHERE l.status = 'R'
"""

PANEL_COVERAGE = f"""
SELECT d.study, d.panel, d.analyte, count(l.record_id) AS results
FROM (SELECT DISTINCT study, panel, analyte FROM ({_FLAT})) d
LEFT JOIN lab_ledger l ON l.study = d.study AND l.panel = d.panel AND l.analyte = d.analyte
  AND l.status IN ('C', 'U')
GROUP BY d.study, d.panel, d.analyte
"""

STATUS_COUNTS = "SELECT study, status, count(*) AS rows FROM lab_ledger GROUP BY study, status"

RUN_SUMMARY = """
SELECT status, count(*) AS rows, count(reason) AS rows_with_reason FROM lab_ledger
WHERE modified_ts >= TIMESTAMP '2025-01-01 00:00:00' AND modified_ts < TIMESTAMP '2025-02-01 00:00:00'
GROUP BY status
"""

ERROR_DIGEST = """
SELECT DISTINCT study, test_id, test_name, reason FROM lab_ledger
WHERE status = 'E' AND (reason LIKE '%unmapped%' OR reason LIKE 'Invalid Unit%' OR reason LIKE '%on-study%')
"""

REQUEUE_ERRORS = """
SELECT record_id, 'N' AS status, 'Reloaded due to: ' || reason AS reason FROM lab_ledger
WHERE status = 'E' AND study LIKE 'Z24_C_01%' AND reason LIKE '%unmapped%' AND patient_id LIKE '%'
"""

APPLY_REQUEUE_RULES = """
WITH rules(rule_no, s, p, r) AS (VALUES (1, '%', '%', '%unmapped%'),
                                        (2, 'Z24_C_0140', '%', 'Patient not on-study'),
                                        (3, '%', '1000001', '%'))
SELECT l.record_id, 'N' AS status, 'Reloaded due to: ' || l.reason AS reason, CAST(min(rule_no) AS INTEGER) AS rule_no
FROM lab_ledger l JOIN rules ON l.study LIKE rules.s AND l.patient_id LIKE rules.p AND l.reason LIKE rules.r
WHERE l.status = 'E'
GROUP BY l.record_id, l.reason
"""

RECHECK_UNMAPPED = """
WITH m AS (SELECT DISTINCT test_id, laboratory FROM test_map WHERE analyte IS NOT NULL)
SELECT l.study, l.test_id, l.laboratory, count(*) AS rejects, bool_or(m.test_id IS NOT NULL) AS now_maps
FROM lab_ledger l LEFT JOIN m ON m.test_id = l.test_id AND m.laboratory = l.laboratory
WHERE l.status = 'E' AND l.reason = 'Lab Test is unmapped'
GROUP BY l.study, l.test_id, l.laboratory
"""

ORDER_POSITIONS = """
WITH p AS (SELECT DISTINCT study, position FROM enrolments),
k AS (SELECT *, regexp_matches(position, '^[A-Za-z]') AS letter,
             coalesce(try_cast(replace(position, '-', '.') AS DOUBLE), 0) AS v FROM p)
SELECT study, position,
       CAST(row_number() OVER (PARTITION BY study ORDER BY letter, CASE WHEN letter THEN NULL ELSE v END, position)
            AS INTEGER) AS rank
FROM k
"""

PATIENT_WATERMARKS = f"""
WITH f AS (SELECT {_FEED_PID.format(c="patient_id")} AS pid, max(inserted_ts) AS w FROM lab_results GROUP BY 1),
e AS (SELECT DISTINCT {_ENROL_PID.format(c="patient_id")} AS pid FROM enrolments WHERE institution LIKE '%MHC%')
SELECT pid AS patient_id, w AS watermark, false AS is_new FROM f
UNION ALL
SELECT pid, CAST(NULL AS TIMESTAMP), true FROM e WHERE pid NOT IN (SELECT pid FROM f)
"""

TAKE_NEW_RESULTS = f"""
WITH f AS (SELECT *, {_FEED_PID.format(c="patient_id")} AS pid FROM lab_results),
w AS (SELECT pid, max(inserted_ts) AS wm FROM f WHERE inserted_ts <= TIMESTAMP '2025-07-01 00:00:00' GROUP BY pid),
np AS (SELECT DISTINCT {_ENROL_PID.format(c="patient_id")} AS pid FROM enrolments WHERE institution LIKE '%MHC%')
SELECT DISTINCT f.result_id, f.inserted_ts, f.text_result, f.pid AS patient_id
FROM f LEFT JOIN w ON w.pid = f.pid
WHERE (w.wm IS NOT NULL AND f.inserted_ts > w.wm) OR (w.pid IS NULL AND f.pid IN (SELECT pid FROM np))
"""

RECOVER_MISSED_RESULTS = f"""
SELECT result_id, min({_FEED_PID.format(c="patient_id")}) AS patient_id, min(inserted_ts) AS first_inserted_ts
FROM lab_results
WHERE {_FEED_PID.format(c="patient_id")} IN (SELECT {_ENROL_PID.format(c="patient_id")} FROM enrolments)
  AND result_id NOT IN (SELECT source_id FROM lab_ledger)
GROUP BY result_id
"""

BACKFILL_PATIENTS = f"""
SELECT DISTINCT result_id, inserted_ts, text_result, {_FEED_PID.format(c="patient_id")} AS patient_id
FROM lab_results
WHERE {_FEED_PID.format(c="patient_id")} IN
      (SELECT {_ENROL_PID.format(c="patient_id")} FROM enrolments WHERE study = 'Z24_C_0101')
  AND result_id NOT IN (SELECT source_id FROM lab_ledger)
"""

ADAPT_WAREHOUSE_ROWS = f"""
SELECT result_id AS source_id, {_FEED_PID.format(c="patient_id")} AS patient_id,
       date_trunc('minute', collected_ts) AS sample_ts, 'CDW' AS laboratory,
       CAST(test_id AS VARCHAR) AS test_id, test_code, test_name,
       nullif(trim(text_result), '') AS result, nullif(trim(test_unit), '') AS unit,
       nullif(trim("range"), '') AS normal_range, inserted_ts AS received_ts, 'N' AS status
FROM lab_results
"""

ADVANCE_FEED_WATERMARK = """
SELECT coalesce(max(inserted_ts), TIMESTAMP '2025-06-30 00:00:00') AS mark, count(*) AS new_lines
FROM lab_results WHERE inserted_ts > TIMESTAMP '2025-06-30 00:00:00'
"""

INGEST_WAREHOUSE_RESULTS = f"""
SELECT DISTINCT r.result_id AS source_id, r.inserted_ts, nullif(trim(r.text_result), '') AS result,
       {_FEED_PID.format(c="r.patient_id")} AS patient_id, date_trunc('minute', r.collected_ts) AS sample_ts,
       'CDW' AS laboratory, CAST(r.test_id AS VARCHAR) AS test_id, r.test_code, r.test_name,
       nullif(trim(r.test_unit), '') AS unit, nullif(trim(r."range"), '') AS normal_range,
       r.inserted_ts AS received_ts, 'N' AS status
FROM lab_results r
WHERE {_FEED_PID.format(c="r.patient_id")} IN (SELECT {_ENROL_PID.format(c="patient_id")} FROM enrolments)
  AND NOT EXISTS (SELECT 1 FROM lab_ledger g
                  WHERE g.laboratory = 'CDW' AND g.source_id = r.result_id
                    AND g.result IS NOT DISTINCT FROM nullif(trim(r.text_result), ''))
"""

TAKE_NEW_OBSERVATIONS = """
SELECT observation_id, event_id, extract_date FROM (
  SELECT *, row_number() OVER (PARTITION BY observation_id ORDER BY extract_date, event_id) AS rn
  FROM lab_observations)
WHERE rn = 1 AND observation_id NOT IN (SELECT source_id FROM lab_ledger WHERE laboratory = 'OBS')
"""

INGEST_OBSERVATIONS = """
SELECT observation_id AS source_id, patient_id,
       try_strptime(split_part(date_text, '.', 1), '%Y-%m-%d %H:%M:%S') AS sample_ts,
       'OBS' AS laboratory, test_id, test_code, test_name, left(result, 200) AS result, unit,
       "range" AS normal_range,
       CASE WHEN upper(trim(test_code)) IN ('.', 'TEMPERATURE') THEN 'E' ELSE 'N' END AS status,
       CASE WHEN upper(trim(test_code)) IN ('.', 'TEMPERATURE') THEN 'Invalid LABTEST_CODE Value' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY observation_id ORDER BY extract_date, event_id) AS rn
      FROM lab_observations)
WHERE rn = 1 AND observation_id NOT IN (SELECT source_id FROM lab_ledger WHERE laboratory = 'OBS')
"""

RESOLVE_BATCH_STUDY = """
SELECT h.record_id, coalesce(s.study, a.study) AS resolved_study,
       coalesce(s.study, a.study) IS NULL AS rejected
FROM manual_hold h
LEFT JOIN (SELECT DISTINCT study FROM intake_controls) s ON s.study = trim(h.study)
LEFT JOIN (SELECT inbound_study, min(study) AS study FROM intake_controls
           WHERE inbound_study IS NOT NULL GROUP BY 1) a ON a.inbound_study = trim(h.study)
"""

PARSE_MANUAL_TIMES = """
WITH h AS (SELECT record_id, trim(date_raw) AS d, trim(time_raw) AS t FROM manual_hold),
p AS (SELECT record_id,
        CASE WHEN regexp_matches(d, '^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$') AND regexp_matches(t, '^[0-9]{1,4}$')
          THEN try_strptime(
            CASE WHEN CAST(split_part(d, '-', 3) AS INTEGER) < 50 THEN '20' ELSE '19' END
              || split_part(d, '-', 3) || '-'
              || lpad(CAST(list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP',
                                          'OCT', 'NOV', 'DEC'], upper(split_part(d, '-', 2))) AS VARCHAR), 2, '0')
              || '-' || lpad(split_part(d, '-', 1), 2, '0') || ' '
              || substr(lpad(t, 4, '0'), 1, 2) || ':' || substr(lpad(t, 4, '0'), 3, 2),
            '%Y-%m-%d %H:%M') END AS ts
      FROM h)
SELECT record_id, ts AS sample_ts, ts IS NULL AS bad FROM p
"""

AUDIT_FEED_DELIVERY = f"""
WITH v AS (SELECT result_id, inserted_ts, nullif(trim(text_result), '') AS value,
                  {_FEED_PID.format(c="patient_id")} IN (SELECT {_ENROL_PID.format(c="patient_id")} FROM enrolments) AS ours FROM lab_results),
r AS (SELECT result_id, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS versions,
             max(inserted_ts) AS last FROM v GROUP BY result_id HAVING bool_or(ours)),
n AS (SELECT r.result_id, versions, max(value) AS latest_value FROM r JOIN v ON v.result_id = r.result_id AND inserted_ts = last GROUP BY ALL)
SELECT result_id, versions, latest_value,
  CASE WHEN NOT EXISTS (FROM lab_ledger WHERE laboratory = 'CDW' AND source_id = result_id) THEN 'MISSING'
       WHEN EXISTS (FROM lab_ledger WHERE laboratory = 'CDW' AND source_id = result_id AND status IN ('C', 'U')
                    AND result IS NOT DISTINCT FROM latest_value) THEN 'CURRENT'
       WHEN EXISTS (FROM lab_ledger WHERE laboratory = 'CDW' AND source_id = result_id AND status IN ('C', 'U')) THEN 'OUTDATED'
       WHEN EXISTS (FROM lab_ledger WHERE laboratory = 'CDW' AND source_id = result_id AND status IN ('N', 'R', 'L', 'W', 'S', 'D')) THEN 'WAITING'
       ELSE 'NOT LOADED' END AS state
FROM n
"""

_FILE = """SELECT line_no, list_transform(string_split(regexp_replace(line, '\\r$', ''), chr(9)), lambda x: nullif(x, '')) AS f
FROM delivered_lines WHERE line_no > 1 AND file = """

RECONCILE_REGISTRY = f"""
WITH l AS (SELECT DISTINCT f[1] AS protocol, {_ENROL_PID.format(c="f[2]")} AS patient_id FROM ({_FILE} 'PROTOCOL_PATIENTS')),
e AS (SELECT DISTINCT replace(substr(study, 2), '_', '-') AS protocol, {_ENROL_PID.format(c="patient_id")} AS patient_id FROM enrolments),
p AS (SELECT * FROM l UNION SELECT * FROM e)
SELECT protocol, patient_id, (protocol, patient_id) IN (FROM l WHERE protocol IS NOT NULL AND patient_id IS NOT NULL) AS listed,
  (protocol, patient_id) IN (FROM e) AS enrolled,
  (SELECT min(substr(f[3], 1, 2000)) FROM ({_FILE} 'PROTOCOLS') WHERE length(f[1]) = 9 AND f[1] = protocol) AS title,
  (SELECT min(f[2]) FROM ({_FILE} 'PATIENTS') WHERE {_ENROL_PID.format(c="f[1]")} = patient_id) AS record_number
FROM p WHERE protocol IS NOT NULL AND patient_id IS NOT NULL
"""

REFRESH_TEST_CATALOG = f"""
WITH c AS (SELECT f[1] AS test_id, CAST(arg_max(coalesce(f[2], ''), line_no) AS VARCHAR) AS class
           FROM ({_FILE} 'TESTS' AND delivery = (SELECT max(delivery) FROM delivered_lines WHERE file = 'TESTS')) WHERE f[1] IS NOT NULL GROUP BY ALL),
n AS (SELECT test_id, CAST(nullif(class, '') AS BIGINT) AS new_class FROM c),
m AS (SELECT * FROM test_map WHERE laboratory = 'CDW'),
o AS (SELECT test_id, min(ec_id) AS old_class FROM m GROUP BY ALL)
SELECT t.test_id, old_class, new_class,
  CASE WHEN t.test_id NOT IN (SELECT test_id FROM o) THEN 'NEW' WHEN t.test_id NOT IN (SELECT test_id FROM n) THEN 'GONE'
       WHEN old_class IS DISTINCT FROM new_class THEN 'MOVED' ELSE 'SAME' END AS change,
  (SELECT CASE WHEN count(DISTINCT analyte) = 1 THEN min(analyte) END FROM m JOIN n AS k ON k.test_id = m.test_id
   WHERE k.new_class = n.new_class AND k.test_id <> t.test_id) AS suggested_analyte
FROM (SELECT test_id FROM n UNION SELECT test_id FROM o) t LEFT JOIN n ON n.test_id = t.test_id LEFT JOIN o ON o.test_id = t.test_id
"""

# Fields of a result line by kind, counted from 1.
_TIMES, _WHOLE = (3, 18, 19, 20, 26, 27), (4, 9, 15, 23, 24, 25)
_DECIMALS = {10: "DECIMAL(7, 2)", 13: "DECIMAL(10, 3)", 16: "DECIMAL(9, 4)", 17: "DECIMAL(9, 4)"}
_DAMAGED = " OR ".join([
    "len(f) > 27", *(f"f[{k}] IS NULL" for k in (1, 2, 4, 26)),
    *(f"(f[{k}] IS NOT NULL AND try_strptime(regexp_replace(f[{k}], ' +', ' ', 'g'), '%b %d %Y %I:%M:%S:%g%p') IS NULL)" for k in _TIMES),
    *(f"(f[{k}] IS NOT NULL AND try_cast(f[{k}] AS BIGINT) IS NULL)" for k in _WHOLE),
    *(f"(f[{k}] IS NOT NULL AND try_cast(f[{k}] AS {kind}) IS NULL)" for k, kind in _DECIMALS.items())])

RECEIVE_DELIVERIES = f"""
WITH x AS (SELECT delivery, line_no, line_id, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS raw FROM delivered_lines
           WHERE line_no > 1 AND file = 'RESULTS'),
l AS (SELECT delivery, line_no, line_id, list_transform(raw, lambda x: nullif(x, '')) AS f FROM x),
c AS (SELECT delivery, line_no, line_id, f[1] AS id, nullif(trim(f[12]), '') AS value, CASE
    WHEN {_DAMAGED} THEN 'damaged'
    WHEN {_FEED_PID.format(c="f[2]")} NOT IN (SELECT {_FEED_PID.format(c="patient_id")} FROM ({BUILD_ROSTER})) THEN 'off_roster'
    WHEN EXISTS (SELECT 1 FROM lab_ledger g WHERE g.laboratory = 'CDW' AND g.source_id = f[1] AND g.result IS NOT DISTINCT FROM nullif(trim(f[12]), '')) THEN 'known'
    ELSE 'new' END AS outcome FROM l),
o AS (SELECT *, row_number() OVER (PARTITION BY outcome, id, value ORDER BY delivery, line_no, line_id) AS k FROM c)
SELECT delivery, count(*) AS lines, count_if(outcome = 'damaged') AS damaged, count_if(outcome = 'off_roster') AS off_roster,
  count_if(outcome = 'known') AS known, count_if(outcome = 'new' AND k > 1) AS repeated, count_if(outcome = 'new' AND k = 1) AS added
FROM o GROUP BY delivery
"""

FIND_MISFILED_RESULTS = f"""
WITH e AS (SELECT study, position, {_ENROL_PID.format(c="patient_id")} AS patient FROM enrolments),
l AS (SELECT *, {_FEED_PID.format(c="patient_id")} AS patient FROM lab_ledger WHERE status IN ('C', 'U', 'L', 'W', 'S', 'D'))
SELECT record_id, patient AS patient_id,
  (SELECT min(e.patient) FROM e WHERE e.study = l.study AND e.position = l.position) AS enrolled_patient,
  (SELECT min(e.position) FROM e WHERE e.study = l.study AND e.patient = l.patient) AS right_position,
  (SELECT max(document_id) FROM stored_panels p WHERE p.end_ts IS NULL AND p.study = l.study AND p.position = l.position
     AND p.panel = l.panel AND p.subset = l.subset AND p.sample_ts = l.sample_ts) AS document_id
FROM l WHERE (study, position) IN (SELECT study, position FROM e) AND (study, position, patient) NOT IN (FROM e)
"""

_UNDER = {v: MAP_ANALYTES.replace(_NEW, "lab_ledger").replace("e.map_version AS ver", f"'{v}' AS ver") for v in ("V1", "V2")}
PREVIEW_MAP_VERSION = f"""
SELECT l.study, l.laboratory, l.test_id, o.analyte AS old_analyte, n.analyte AS new_analyte, count(*) AS results,
  count_if(l.status IN ('C', 'U')) AS loaded
FROM lab_ledger l JOIN ({_EFFECTIVE}) e ON e.study = l.study AND e.laboratory = l.laboratory
JOIN ({_UNDER["V1"]}) o ON o.record_id = l.record_id JOIN ({_UNDER["V2"]}) n ON n.record_id = l.record_id
WHERE o.analyte IS DISTINCT FROM n.analyte GROUP BY ALL
"""

STATUS_LEVELS = " UNION ALL ".join(
    f"SELECT '{level}' AS level, {value} AS value, status, count(*) AS rows FROM lab_ledger GROUP BY ALL" for level, value in (
        ("study", "study"), ("patient", _FEED_PID.format(c="patient_id")), ("sample day", "CAST(CAST(sample_ts AS DATE) AS VARCHAR)"), ("reason", "reason")))

# Query name -> reference SQL, for every job whose result is fully determined.
BY_QUERY = {
    "receive_deliveries": RECEIVE_DELIVERIES,
    "find_misfiled_results": FIND_MISFILED_RESULTS,
    "preview_map_version": PREVIEW_MAP_VERSION,
    "status_levels": STATUS_LEVELS,
    "audit_feed_delivery": AUDIT_FEED_DELIVERY,
    "reconcile_registry": RECONCILE_REGISTRY,
    "refresh_test_catalog": REFRESH_TEST_CATALOG,
    "effective_controls": EFFECTIVE_CONTROLS,
    "flatten_design": FLATTEN_DESIGN,
    "lab_vocabularies": LAB_VOCABULARIES,
    "current_answers": CURRENT_ANSWERS,
    "build_roster": BUILD_ROSTER,
    "repeat_enrolments": REPEAT_ENROLMENTS,
    "enrolment_windows": ENROLMENT_WINDOWS,
    "assign_study": ASSIGN_STUDY,
    "fan_out_enrolments": FAN_OUT_ENROLMENTS,
    "check_study_open": CHECK_STUDY_OPEN,
    "clean_and_bound": CLEAN_AND_BOUND,
    "check_repeat_enrolment": CHECK_REPEAT_ENROLMENT,
    "check_required": CHECK_REQUIRED,
    "check_blocklists": CHECK_BLOCKLISTS,
    "check_date_window": CHECK_DATE_WINDOW,
    "check_analyte_known": CHECK_ANALYTE_KNOWN,
    "test_crosswalk": TEST_CROSSWALK,
    "count_mappings": COUNT_MAPPINGS,
    "check_double_mapped": CHECK_DOUBLE_MAPPED,
    "map_analytes": MAP_ANALYTES,
    "check_single_panel": CHECK_SINGLE_PANEL,
    "place_on_panel": PLACE_ON_PANEL,
    "route_other_labs": ROUTE_OTHER_LABS,
    "check_mapped": CHECK_MAPPED,
    "check_form": CHECK_FORM,
    "check_unit": CHECK_UNIT,
    "check_qualifier": CHECK_QUALIFIER,
    "normalize_units": NORMALIZE_UNITS,
    "clone_unit_map": CLONE_UNIT_MAP,
    "audit_design": AUDIT_DESIGN,
    "discover_observed_tests": DISCOVER_OBSERVED_TESTS,
    "seed_test_map": SEED_TEST_MAP,
    "mark_loaded_duplicates": MARK_LOADED_DUPLICATES,
    "mark_batch_duplicates": MARK_BATCH_DUPLICATES,
    "route_for_review": ROUTE_FOR_REVIEW,
    "classify_changes": CLASSIFY_CHANGES,
    "sequence_corrections": SEQUENCE_CORRECTIONS,
    "plan_update_waves": PLAN_UPDATE_WAVES,
    "resolve_document_slot": RESOLVE_DOCUMENT_SLOT,
    "allocate_visits": ALLOCATE_VISITS,
    "reconcile_loaded": RECONCILE_LOADED,
    "patient_trace": PATIENT_TRACE,
    "work_queue": WORK_QUEUE,
    "panel_coverage": PANEL_COVERAGE,
    "status_counts": STATUS_COUNTS,
    "run_summary": RUN_SUMMARY,
    "error_digest": ERROR_DIGEST,
    "requeue_errors": REQUEUE_ERRORS,
    "apply_requeue_rules": APPLY_REQUEUE_RULES,
    "recheck_unmapped": RECHECK_UNMAPPED,
    "order_positions": ORDER_POSITIONS,
    "patient_watermarks": PATIENT_WATERMARKS,
    "take_new_results": TAKE_NEW_RESULTS,
    "recover_missed_results": RECOVER_MISSED_RESULTS,
    "backfill_patients": BACKFILL_PATIENTS,
    "adapt_warehouse_rows": ADAPT_WAREHOUSE_ROWS,
    "advance_feed_watermark": ADVANCE_FEED_WATERMARK,
    "ingest_warehouse_results": INGEST_WAREHOUSE_RESULTS,
    "take_new_observations": TAKE_NEW_OBSERVATIONS,
    "ingest_observations": INGEST_OBSERVATIONS,
    "resolve_batch_study": RESOLVE_BATCH_STUDY,
    "parse_manual_times": PARSE_MANUAL_TIMES,
}
