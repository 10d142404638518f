"""Plain SQL statements of what the study queries return, for cross-checking.

Each constant is one self-contained query over views named after the cohort
tables (``participants``, ``coded_slots``, ...). They are written for DuckDB
directly from the definitions of the queries, independently of the Spark
plans, and the test-suite compares the two on small tables. ``STATEMENTS``
maps query names to their SQL.
"""

from __future__ import annotations

# Shared definitions: cases, the severity universe, classified prescriptions
# and self-reports, repeat criteria and hospital evidence.
STUDY_VIEWS = r"""
WITH
gp_list AS (
    SELECT DISTINCT coding_system,
           CASE WHEN code LIKE '%' || chr(13) THEN left(code, length(code) - 1) ELSE code END AS code
    FROM codings
    WHERE code_list = 'atopic_dermatitis' AND coding_system IN ('read_2', 'read_3')
),
gp_codes AS (SELECT * FROM gp_list WHERE code IS NOT NULL AND trim(code) <> ''),
gp_dx AS (
    SELECT DISTINCT g.eid FROM gp_clinical g JOIN gp_codes l ON l.coding_system = 'read_2' AND l.code = g.read_2
    UNION
    SELECT DISTINCT g.eid FROM gp_clinical g JOIN gp_codes l ON l.coding_system = 'read_3' AND l.code = g.read_3
),
case_icd AS (SELECT DISTINCT eid FROM coded_slots WHERE field_id = 41270 AND code IN ('L20', 'L208', 'L209')),
case_sr AS (SELECT DISTINCT eid FROM coded_slots WHERE field_id = 20002 AND code = '1452'),
cases AS (
    SELECT p.eid, i.eid IS NOT NULL AS icd10, s.eid IS NOT NULL AS self_report, g.eid IS NOT NULL AS gp_diagnosis
    FROM (SELECT DISTINCT eid FROM participants) p
    LEFT JOIN case_icd i ON i.eid = p.eid
    LEFT JOIN case_sr s ON s.eid = p.eid
    LEFT JOIN gp_dx g ON g.eid = p.eid
    WHERE i.eid IS NOT NULL OR s.eid IS NOT NULL OR g.eid IS NOT NULL
),
case_rx AS (SELECT r.* FROM prescriptions r WHERE r.eid IN (SELECT eid FROM cases)),
universe AS (SELECT eid FROM cases WHERE eid IN (SELECT eid FROM case_rx)),
named_rx AS (
    SELECT eid, issue_date, drug_name,
           CASE WHEN read_2 IS NULL OR read_2 = '' THEN '-' ELSE read_2 END AS read_2,
           CASE WHEN bnf_code IS NULL OR bnf_code = '' THEN '-' ELSE bnf_code END AS bnf_code,
           CASE WHEN dmd_code IS NULL OR dmd_code = '' THEN '-' ELSE dmd_code END AS dmd_code,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(replace(drug_name, ' ', '_'),
               '[0-9]+_mg', '(!mg_dose!)', 'g'), '[0-9]+mg', '(!mg_dose!)', 'g'),
               '[0-9]+_%', '(!%_conc!)', 'g'), '[0-9]+%', '(!%_conc!)', 'g'),
               '[0-9]+gms', '(!gms_weight!)', 'g'), '[0-9]+cm', '(!cm_length!)', 'g'),
               '[0-9]+ml', '(!ml_vol!)', 'g') AS drug
    FROM case_rx
    WHERE drug_name IS NOT NULL AND drug_name <> ''
),
class_names AS (
    SELECT * FROM (VALUES
        (0, 'methotrexate'), (1, 'ciclosporin'), (2, 'azathioprine'), (3, 'mycophenolate'),
        (4, 'mild_steroids'), (5, 'moderately_potent_steroids'), (6, 'potent_steroids'),
        (7, 'super_potent_steroids'), (8, 'ad_antiinflammatory_topicals'), (9, 'topical_steroids'),
        (10, 'topical_calcineurin_inhibitors'), (11, 'topical_coal_tar'), (12, 'topical_zinc'),
        (13, 'topical_ichthammol'), (14, 'emollients')) t(class_order, drug_class)
),
pairs AS (
    SELECT source, drug_key, drug, drug_class FROM (
        UNPIVOT class_sheet ON methotrexate, ciclosporin, azathioprine, mycophenolate, mild_steroids,
            moderately_potent_steroids, potent_steroids, super_potent_steroids, ad_antiinflammatory_topicals,
            topical_steroids, topical_calcineurin_inhibitors, topical_coal_tar, topical_zinc, topical_ichthammol,
            emollients
        INTO NAME drug_class VALUE v)
    WHERE v = 1
),
gp_classified AS (
    SELECT r.*, p.drug_class FROM named_rx r JOIN pairs p ON p.source = 'gp' AND p.drug_key = r.drug
),
universe_med AS (
    SELECT * FROM coded_slots
    WHERE field_id = 20003 AND code IS NOT NULL AND eid IN (SELECT eid FROM universe)
),
sr_classified AS (
    SELECT m.*, p.drug_class, p.drug FROM universe_med m JOIN pairs p ON p.source = 'sr' AND p.drug_key = m.code
),
repeat_members AS (
    SELECT * FROM (VALUES
        (0, 'super_potent_steroids_x2', 'super_potent_steroids'),
        (1, 'potent_steroids_x2', 'potent_steroids'),
        (1, 'potent_steroids_x2', 'super_potent_steroids')) t(label_order, label, drug_class)
),
repeat_labels AS (SELECT DISTINCT label_order, label FROM repeat_members),
gp_repeat_hits AS (
    SELECT c.eid, m.label
    FROM gp_classified c JOIN repeat_members m ON m.drug_class = c.drug_class
    GROUP BY c.eid, m.label
    HAVING count(DISTINCT c.issue_date) + max(CASE WHEN c.issue_date IS NULL THEN 1 ELSE 0 END) >= 2
),
sr_repeat_hits AS (
    SELECT c.eid, m.label
    FROM sr_classified c JOIN repeat_members m ON m.drug_class = c.drug_class
    GROUP BY c.eid, m.label
    HAVING count(DISTINCT (c.instance, c.slot)) >= 2
),
hospital_codes AS (
    SELECT * FROM (VALUES
        (41272, 'S121'), (41272, 'S122'), (41272, 'S123'), (41272, 'S124'), (41272, 'S128'), (41272, 'S129'),
        (41202, 'L20'), (41202, 'L208'), (41202, 'L209'),
        (41203, '691'), (41203, '6918'), (41203, '69180')) t(field_id, code)
),
hospital AS (
    SELECT s.eid, s.field_id, s.code, count(DISTINCT (s.instance, s.slot)) AS n
    FROM coded_slots s JOIN hospital_codes h ON h.field_id = s.field_id AND h.code = s.code
    WHERE s.eid IN (SELECT eid FROM participants)
    GROUP BY s.eid, s.field_id, s.code
),
criteria_hits AS (
    SELECT DISTINCT eid, drug_class AS criterion FROM gp_classified
    UNION SELECT DISTINCT eid, drug_class FROM sr_classified
    UNION SELECT eid, label FROM gp_repeat_hits
    UNION SELECT eid, label FROM sr_repeat_hits
    UNION SELECT DISTINCT eid, 'OTHER' FROM hospital
),
severity AS (
    SELECT u.eid,
        coalesce(bool_or(h.criterion IN ('methotrexate', 'ciclosporin', 'azathioprine', 'mycophenolate')), false) AS sys,
        coalesce(bool_or(h.criterion IN ('topical_steroids', 'topical_calcineurin_inhibitors')), false) AS d2x,
        coalesce(bool_or(h.criterion IN ('topical_coal_tar', 'topical_zinc', 'topical_ichthammol')), false) AS d3x,
        coalesce(bool_or(h.criterion = 'OTHER'), false) AS other,
        coalesce(bool_or(h.criterion = 'super_potent_steroids'), false) AS sps,
        coalesce(bool_or(h.criterion = 'potent_steroids'), false) AS ps,
        coalesce(bool_or(h.criterion = 'super_potent_steroids_x2'), false) AS sps2,
        coalesce(bool_or(h.criterion = 'potent_steroids_x2'), false) AS ps2
    FROM universe u LEFT JOIN criteria_hits h ON h.eid = u.eid
    GROUP BY u.eid
),
severity_flags AS (
    SELECT eid,
        sys::INT AS d1,
        (sys OR d2x)::INT AS d2,
        (sys OR d2x OR d3x)::INT AS d3,
        (sys OR other)::INT AS d4,
        (sys OR sps)::INT AS d5,
        (sys OR sps OR ps)::INT AS d6,
        (sys OR sps2)::INT AS d7,
        (sys OR ps2)::INT AS d8,
        (sys OR ps2 OR other)::INT AS d9,
        (sys OR sps2 OR other)::INT AS d10
    FROM severity
),
linked AS (
    SELECT s.*, l.sample_id
    FROM severity_flags s LEFT JOIN linker l ON l.eid = s.eid
    WHERE s.eid NOT IN (SELECT eid FROM withdrawals)
),
default_excluded AS (
    SELECT DISTINCT sample_id FROM exclusions
    WHERE exc_reason IN ('sex_mismatch', 'sex_chr_aneuploidy', 'het_miss_outliers', 'non_europeans')
),
analysis_rows AS (
    SELECT * FROM linked
    WHERE sample_id IS NULL OR sample_id NOT IN (SELECT sample_id FROM default_excluded)
),
source_hits AS (
    SELECT DISTINCT eid, 'gp' AS source, drug_class AS variable FROM gp_classified
    UNION SELECT eid, 'gp', label FROM gp_repeat_hits
    UNION SELECT DISTINCT eid, 'sr', drug_class FROM sr_classified
    UNION SELECT eid, 'sr', label FROM sr_repeat_hits
    UNION SELECT DISTINCT eid, 'hospital', code FROM hospital
),
evidence_variables AS (
    SELECT 'gp' AS source, drug_class AS variable FROM class_names
    UNION ALL SELECT 'gp', label FROM repeat_labels
    UNION ALL SELECT 'sr', drug_class FROM class_names
    UNION ALL SELECT 'sr', label FROM repeat_labels
    UNION ALL SELECT 'hospital', code FROM hospital_codes
),
covariates AS (
    SELECT p.fid, p.iid, p.pc1, p.pc2, p.pc3, p.pc4, p.pc5, p.pc6, p.pc7, p.pc8, p.pc9, p.pc10,
           pa.sex::INT AS sex, (2024 - pa.birth_year)::INT AS age
    FROM pcs p
    LEFT JOIN linker l ON l.sample_id = p.iid
    LEFT JOIN participants pa ON pa.eid = l.eid
    WHERE p.iid IN (SELECT sample_id FROM analysis_rows WHERE sample_id IS NOT NULL)
),
analysed AS (
    SELECT a.sample_id, a.d4 AS severe, c.*
    FROM analysis_rows a JOIN covariates c ON c.iid = a.sample_id
    WHERE a.sample_id IN (SELECT sample_id FROM genotypes)
      AND c.sex IS NOT NULL AND c.age IS NOT NULL AND c.pc1 IS NOT NULL AND c.pc2 IS NOT NULL
      AND c.pc3 IS NOT NULL AND c.pc4 IS NOT NULL AND c.pc5 IS NOT NULL AND c.pc6 IS NOT NULL
      AND c.pc7 IS NOT NULL AND c.pc8 IS NOT NULL AND c.pc9 IS NOT NULL AND c.pc10 IS NOT NULL
)
"""

GP_DIAGNOSIS_MATCH = STUDY_VIEWS + "SELECT eid FROM gp_dx"

CASE_ASCERTAINMENT = STUDY_VIEWS + "SELECT eid, icd10, self_report, gp_diagnosis FROM cases"

SEVERITY_UNIVERSE = STUDY_VIEWS + "SELECT eid FROM universe"

CASE_CODE_COUNTS = """
WITH codes AS (SELECT * FROM (VALUES (41270, 'L20'), (41270, 'L208'), (41270, 'L209'), (20002, '1452'))
               t(field_id, code))
SELECT p.eid, c.field_id, c.code,
       (SELECT count(DISTINCT (s.instance, s.slot)) FROM coded_slots s
        WHERE s.eid = p.eid AND s.field_id = c.field_id AND s.code = c.code)::BIGINT AS n
FROM (SELECT DISTINCT eid FROM participants) p CROSS JOIN codes c
"""

CASE_SUMMARY = STUDY_VIEWS + """,
counts AS (
    SELECT 'L20' AS variable, (SELECT count(DISTINCT eid) FROM coded_slots
        WHERE field_id = 41270 AND code = 'L20' AND eid IN (SELECT eid FROM cases)) AS n, 41270 AS field_id
    UNION ALL SELECT 'L208', (SELECT count(DISTINCT eid) FROM coded_slots
        WHERE field_id = 41270 AND code = 'L208' AND eid IN (SELECT eid FROM cases)), 41270
    UNION ALL SELECT 'L209', (SELECT count(DISTINCT eid) FROM coded_slots
        WHERE field_id = 41270 AND code = 'L209' AND eid IN (SELECT eid FROM cases)), 41270
    UNION ALL SELECT '1452', (SELECT count(DISTINCT eid) FROM coded_slots
        WHERE field_id = 20002 AND code = '1452' AND eid IN (SELECT eid FROM cases)), 20002
    UNION ALL SELECT 'gp_diagnosis', (SELECT count(*) FROM cases WHERE gp_diagnosis), NULL
)
SELECT variable, n::BIGINT AS n,
       (SELECT min(meaning) FROM codings d WHERE d.code = c.variable AND
            d.coding_system = CASE c.field_id WHEN 41270 THEN 'icd10' WHEN 20002 THEN 'self_report_illness' END)
           AS code_meaning,
       field_id::INT AS field_id
FROM counts c
UNION ALL SELECT 'unique_cases', (SELECT count(*) FROM cases)::BIGINT, NULL, NULL
UNION ALL SELECT 'non_unique_cases', (SELECT sum(n) FROM counts)::BIGINT, NULL, NULL
"""

HOSPITAL_EVIDENCE = STUDY_VIEWS + "SELECT eid, field_id, code, n::BIGINT AS n FROM hospital"

SR_CODE_COUNTS = STUDY_VIEWS + """
SELECT eid, code, count(DISTINCT (instance, slot))::BIGINT AS n
FROM coded_slots
WHERE field_id = 20003 AND code IS NOT NULL AND eid IN (SELECT eid FROM cases)
GROUP BY eid, code
"""

CLASS_SHEET_PAIRS = STUDY_VIEWS + "SELECT source, drug_key, drug_class FROM pairs"

GP_CLASS_EXPOSURE = STUDY_VIEWS + """
SELECT u.eid, c.drug_class,
       EXISTS (SELECT 1 FROM gp_classified g WHERE g.eid = u.eid AND g.drug_class = c.drug_class) AS exposed
FROM universe u CROSS JOIN class_names c
"""

SR_CLASS_EXPOSURE = STUDY_VIEWS + """
SELECT u.eid, c.drug_class,
       EXISTS (SELECT 1 FROM sr_classified g WHERE g.eid = u.eid AND g.drug_class = c.drug_class) AS exposed
FROM universe u CROSS JOIN class_names c
"""

GP_REPEAT_EXPOSURE = STUDY_VIEWS + """
SELECT u.eid, l.label AS drug_class,
       EXISTS (SELECT 1 FROM gp_repeat_hits h WHERE h.eid = u.eid AND h.label = l.label) AS "repeat"
FROM universe u CROSS JOIN repeat_labels l
"""

SR_REPEAT_EXPOSURE = STUDY_VIEWS + """
SELECT u.eid, l.label AS drug_class,
       EXISTS (SELECT 1 FROM sr_repeat_hits h WHERE h.eid = u.eid AND h.label = l.label) AS "repeat"
FROM universe u CROSS JOIN repeat_labels l
"""

SEVERITY_DEFINITIONS = STUDY_VIEWS + "SELECT * FROM severity_flags"

SEVERITY_COUNTS = STUDY_VIEWS + """
SELECT 'universe' AS definition, count(*)::BIGINT AS n FROM severity_flags
UNION ALL SELECT 'd1', sum(d1)::BIGINT FROM severity_flags
UNION ALL SELECT 'd2', sum(d2)::BIGINT FROM severity_flags
UNION ALL SELECT 'd3', sum(d3)::BIGINT FROM severity_flags
UNION ALL SELECT 'd4', sum(d4)::BIGINT FROM severity_flags
UNION ALL SELECT 'd5', sum(d5)::BIGINT FROM severity_flags
UNION ALL SELECT 'd6', sum(d6)::BIGINT FROM severity_flags
UNION ALL SELECT 'd7', sum(d7)::BIGINT FROM severity_flags
UNION ALL SELECT 'd8', sum(d8)::BIGINT FROM severity_flags
UNION ALL SELECT 'd9', sum(d9)::BIGINT FROM severity_flags
UNION ALL SELECT 'd10', sum(d10)::BIGINT FROM severity_flags
"""

SOURCE_CONCORDANCE = STUDY_VIEWS + """,
gp AS (SELECT DISTINCT eid, drug_class FROM gp_classified),
sr AS (SELECT DISTINCT eid, drug_class FROM sr_classified)
SELECT c.drug_class,
       (SELECT count(*) FROM gp WHERE gp.drug_class = c.drug_class)::BIGINT AS n_gp,
       (SELECT count(*) FROM sr WHERE sr.drug_class = c.drug_class)::BIGINT AS n_sr,
       (SELECT count(*) FROM gp JOIN sr USING (eid, drug_class) WHERE gp.drug_class = c.drug_class)::BIGINT AS n_both
FROM class_names c WHERE c.class_order < 4
"""

CASE_PRESCRIPTION_EXTRACT = STUDY_VIEWS + """
SELECT eid, issue_date,
       CASE WHEN read_2 IS NULL OR read_2 = '' THEN '-' ELSE read_2 END AS read_2,
       CASE WHEN bnf_code IS NULL OR bnf_code = '' THEN '-' ELSE bnf_code END AS bnf_code,
       CASE WHEN dmd_code IS NULL OR dmd_code = '' THEN '-' ELSE dmd_code END AS dmd_code,
       CASE WHEN drug_name IS NULL OR drug_name = '' THEN '[missing]' ELSE drug_name END AS drug_name
FROM case_rx
"""

CODE_TUPLE_COUNTS = STUDY_VIEWS + """
SELECT read_2, bnf_code, dmd_code, drug, count(*)::BIGINT AS n FROM named_rx GROUP BY ALL
"""

PRESCRIPTION_VOCABULARY = STUDY_VIEWS + """,
tuples AS (SELECT drug, read_2, bnf_code, dmd_code, count(*) AS n FROM named_rx GROUP BY ALL)
SELECT sum(n)::BIGINT AS total_count,
       string_agg(read_2, ';' ORDER BY read_2::BLOB, bnf_code::BLOB, dmd_code::BLOB) AS read_2_concat,
       string_agg(bnf_code, ';' ORDER BY read_2::BLOB, bnf_code::BLOB, dmd_code::BLOB) AS bnf_code_concat,
       string_agg(dmd_code, ';' ORDER BY read_2::BLOB, bnf_code::BLOB, dmd_code::BLOB) AS dmd_code_concat,
       drug, left(drug, 20) AS drug_first_20
FROM tuples GROUP BY drug
"""

DRUG_SEARCH = STUDY_VIEWS + """
SELECT drug, count(*)::BIGINT AS total_count, count(DISTINCT eid)::BIGINT AS people
FROM named_rx WHERE regexp_matches(drug, '[Cc]lobetasol') GROUP BY drug
"""

UNNAMED_PRESCRIPTIONS = STUDY_VIEWS + """
SELECT data_provider, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE drug_name IS NULL OR drug_name = '')::BIGINT AS unnamed,
       count(*) FILTER (WHERE NOT (drug_name IS NULL OR drug_name = ''))::BIGINT AS named,
       count(DISTINCT eid) FILTER (WHERE drug_name IS NULL OR drug_name = '')::BIGINT AS unnamed_people
FROM case_rx GROUP BY data_provider
"""

SELF_REPORT_VOCABULARY = STUDY_VIEWS + """
SELECT s.code, count(DISTINCT s.eid)::BIGINT AS n,
       (SELECT min(meaning) FROM codings d WHERE d.coding_system = 'self_report_medication' AND d.code = s.code)
           AS drug,
       NULL::VARCHAR AS include_final, NULL::VARCHAR AS systemic, NULL::VARCHAR AS eczema_specific,
       NULL::VARCHAR AS antiinflammatory_topicals, NULL::VARCHAR AS emollients, NULL::VARCHAR AS comments
FROM coded_slots s
WHERE s.field_id = 20003 AND s.code IS NOT NULL AND s.eid IN (SELECT eid FROM cases)
GROUP BY s.code
"""

GP_CLASS_CODELIST = STUDY_VIEWS + """
SELECT DISTINCT drug_class, drug_name AS drug, read_2, bnf_code, dmd_code FROM gp_classified
"""

ORPHAN_CLASS_KEYS = STUDY_VIEWS + """
SELECT source, drug_key,
       coalesce(methotrexate = 1 OR ciclosporin = 1 OR azathioprine = 1 OR mycophenolate = 1
                OR mild_steroids = 1 OR moderately_potent_steroids = 1 OR potent_steroids = 1
                OR super_potent_steroids = 1 OR ad_antiinflammatory_topicals = 1 OR topical_steroids = 1
                OR topical_calcineurin_inhibitors = 1 OR topical_coal_tar = 1 OR topical_zinc = 1
                OR topical_ichthammol = 1 OR emollients = 1, false) AS member
FROM class_sheet k
WHERE (source = 'gp' AND drug_key NOT IN (SELECT drug FROM named_rx))
   OR (source = 'sr' AND drug_key NOT IN (SELECT code FROM coded_slots
                                          WHERE field_id = 20003 AND code IS NOT NULL
                                            AND eid IN (SELECT eid FROM cases)))
"""

COHORT_SET_OPERATIONS = STUDY_VIEWS + """,
rx AS (SELECT DISTINCT eid FROM prescriptions)
SELECT 'cases_and_rx' AS set_name, (SELECT count(*) FROM cases WHERE eid IN (SELECT eid FROM rx))::BIGINT AS n
UNION ALL SELECT 'cases_without_rx', (SELECT count(*) FROM cases WHERE eid NOT IN (SELECT eid FROM rx))
UNION ALL SELECT 'rx_without_case', (SELECT count(*) FROM rx WHERE eid NOT IN (SELECT eid FROM cases))
UNION ALL SELECT 'cases_or_rx', (SELECT count(*) FROM (SELECT eid FROM cases UNION SELECT eid FROM rx))
"""

PHENOTYPE_FILE = STUDY_VIEWS + "SELECT sample_id AS fid, sample_id AS iid, d4 AS severe FROM analysis_rows"

MOD_SEVERE_PHENOTYPE_FILE = STUDY_VIEWS + "SELECT sample_id AS fid, sample_id AS iid, d9 AS severe FROM analysis_rows"

PHENOTYPE_EXPORT_CODED = STUDY_VIEWS + """
SELECT sample_id AS fid, sample_id AS iid, (d4 + 1)::INT AS severe FROM analysis_rows
"""

PHENOTYPE_LONG = STUDY_VIEWS + """
SELECT sample_id AS fid, sample_id AS iid, 'severe' AS phenotype, d4 AS value FROM analysis_rows
UNION ALL SELECT sample_id, sample_id, 'mod_severe', d9 FROM analysis_rows
"""

FILTER_RECONCILIATION = STUDY_VIEWS + """
SELECT 'severity' AS stage, count(*)::BIGINT AS rows, sum(d4)::BIGINT AS d4, sum(d9)::BIGINT AS d9
FROM severity_flags
UNION ALL SELECT 'after_withdrawals', count(*), sum(d4), sum(d9) FROM linked
UNION ALL SELECT 'after_exclusions', count(*), sum(d4), sum(d9) FROM analysis_rows
"""

EXCLUSION_SCENARIOS = STUDY_VIEWS + """,
scenario_reasons AS (
    SELECT * FROM (VALUES
        ('standard', 'sex_mismatch'), ('standard', 'sex_chr_aneuploidy'), ('standard', 'het_miss_outliers'),
        ('relatives', 'sex_mismatch'), ('relatives', 'sex_chr_aneuploidy'), ('relatives', 'het_miss_outliers'),
        ('relatives', 'minimal_relateds'),
        ('non_europeans', 'sex_mismatch'), ('non_europeans', 'sex_chr_aneuploidy'),
        ('non_europeans', 'het_miss_outliers'), ('non_europeans', 'non_europeans'),
        ('relatives_non_europeans', 'sex_mismatch'), ('relatives_non_europeans', 'sex_chr_aneuploidy'),
        ('relatives_non_europeans', 'het_miss_outliers'), ('relatives_non_europeans', 'minimal_relateds'),
        ('relatives_non_europeans', 'non_europeans')) t(scenario, exc_reason)
),
scenarios AS (SELECT DISTINCT scenario FROM scenario_reasons),
kept AS (
    SELECT s.scenario, l.* FROM scenarios s CROSS JOIN linked l
    WHERE l.sample_id IS NULL OR NOT EXISTS (
        SELECT 1 FROM exclusions e JOIN scenario_reasons r ON r.exc_reason = e.exc_reason
        WHERE r.scenario = s.scenario AND e.sample_id = l.sample_id)
)
SELECT scenario, 'd4' AS definition, sum(d4)::BIGINT AS cases, count(*) FILTER (WHERE d4 = 0)::BIGINT AS controls
FROM kept GROUP BY scenario
UNION ALL
SELECT scenario, 'd9', sum(d9)::BIGINT, count(*) FILTER (WHERE d9 = 0)::BIGINT FROM kept GROUP BY scenario
"""

ELIGIBILITY_LISTS = """
WITH excluded_samples AS (
    SELECT DISTINCT sample_id FROM exclusions
    WHERE exc_reason IN ('sex_mismatch', 'sex_chr_aneuploidy', 'het_miss_outliers', 'non_europeans')
),
excluded AS (
    SELECT eid FROM linker WHERE sample_id IN (SELECT sample_id FROM excluded_samples)
    UNION SELECT eid FROM withdrawals
)
SELECT eid, 'excluded' AS status FROM excluded
UNION ALL
SELECT DISTINCT eid, 'included' FROM linker WHERE eid NOT IN (SELECT eid FROM excluded)
"""

EXCLUSION_REASON_COUNTS = """
SELECT e.exc_reason, count(*)::BIGINT AS entries, count(DISTINCT e.sample_id)::BIGINT AS samples,
       (SELECT count(DISTINCT l.eid) FROM linker l
        WHERE l.sample_id IN (SELECT sample_id FROM exclusions x WHERE x.exc_reason = e.exc_reason))::BIGINT AS linked
FROM exclusions e GROUP BY e.exc_reason
"""

DOSE_MASKING = """
SELECT drug_name,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
       regexp_replace(replace(drug_name, ' ', '_'),
           '[0-9]+_mg', '(!mg_dose!)', 'g'), '[0-9]+mg', '(!mg_dose!)', 'g'),
           '[0-9]+_%', '(!%_conc!)', 'g'), '[0-9]+%', '(!%_conc!)', 'g'),
           '[0-9]+gms', '(!gms_weight!)', 'g'), '[0-9]+cm', '(!cm_length!)', 'g'),
           '[0-9]+ml', '(!ml_vol!)', 'g') AS masked
FROM (SELECT DISTINCT drug_name FROM prescriptions WHERE drug_name IS NOT NULL AND drug_name <> '')
"""

BNF_CODE_REPAIR = """
SELECT bnf_code,
       CASE bnf_code WHEN '8020200' THEN '08020200' WHEN '8020100' THEN '08020100' ELSE bnf_code END AS repaired
FROM (SELECT DISTINCT bnf_code FROM prescriptions WHERE bnf_code IS NOT NULL)
"""

CODE_LABELS = """
WITH systems AS (
    SELECT * FROM (VALUES (41270, 'icd10'), (41202, 'icd10'), (41203, 'icd9'), (41272, 'opcs4'),
                          (20002, 'self_report_illness'), (20003, 'self_report_medication')) t(field_id, coding_system)
),
held AS (
    SELECT field_id, code, count(DISTINCT eid) AS n FROM coded_slots WHERE code IS NOT NULL GROUP BY ALL
)
SELECT h.field_id, h.code,
       (SELECT min(d.meaning) FROM codings d JOIN systems s ON s.coding_system = d.coding_system
        WHERE s.field_id = h.field_id AND d.code = h.code) AS meaning,
       h.n::BIGINT AS n
FROM held h
"""

UNEXPECTED_PARENT_CODES = """
SELECT count(*)::BIGINT AS slots, count(DISTINCT eid)::BIGINT AS people
FROM (SELECT DISTINCT eid, instance, slot FROM coded_slots WHERE field_id = 41272 AND code = 'S12')
"""

COLUMN_MISSINGNESS = """
SELECT 'prescriptions' AS table_name, 'issue_date' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE issue_date IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE issue_date IN ('', '-', '[missing]'))::BIGINT AS empties FROM prescriptions
UNION ALL SELECT 'prescriptions', 'read_2', count(*), count(*) FILTER (WHERE read_2 IS NULL),
       count(*) FILTER (WHERE read_2 IN ('', '-', '[missing]')) FROM prescriptions
UNION ALL SELECT 'prescriptions', 'bnf_code', count(*), count(*) FILTER (WHERE bnf_code IS NULL),
       count(*) FILTER (WHERE bnf_code IN ('', '-', '[missing]')) FROM prescriptions
UNION ALL SELECT 'prescriptions', 'dmd_code', count(*), count(*) FILTER (WHERE dmd_code IS NULL),
       count(*) FILTER (WHERE dmd_code IN ('', '-', '[missing]')) FROM prescriptions
UNION ALL SELECT 'prescriptions', 'drug_name', count(*), count(*) FILTER (WHERE drug_name IS NULL),
       count(*) FILTER (WHERE drug_name IN ('', '-', '[missing]')) FROM prescriptions
UNION ALL SELECT 'participants', 'sex', count(*), count(*) FILTER (WHERE sex IS NULL),
       count(*) FILTER (WHERE sex IS NULL) FROM participants
UNION ALL SELECT 'participants', 'birth_year', count(*), count(*) FILTER (WHERE birth_year IS NULL),
       count(*) FILTER (WHERE birth_year IS NULL) FROM participants
UNION ALL SELECT 'participants', 'age_at_assessment', count(*), count(*) FILTER (WHERE age_at_assessment IS NULL),
       count(*) FILTER (WHERE age_at_assessment IS NULL) FROM participants
"""

GENOTYPE_VALUES = """
WITH rows AS (SELECT DISTINCT sample_id, chrom, dosages FROM genotypes),
cells AS (
    SELECT r.sample_id, r.chrom, i - 1 AS array_index, r.dosages[i] AS dosage
    FROM rows r, range(1, len(r.dosages) + 1) t(i)
),
stats AS (
    SELECT chrom, array_index, count(dosage) AS n_called, count(*) - count(dosage) AS n_missing,
           coalesce(sum(dosage::DOUBLE), 0) AS dosage_sum
    FROM cells GROUP BY chrom, array_index
)
"""

GENOTYPE_INGEST = GENOTYPE_VALUES + """
SELECT v.variant_id, v.chrom, v.pos, v.ref, v.alt, coalesce(s.n_called, 0)::BIGINT AS n_called,
       coalesce(s.n_missing, 0)::BIGINT AS n_missing, coalesce(s.dosage_sum, 0.0) AS dosage_sum
FROM variants v LEFT JOIN stats s ON s.chrom = v.chrom AND s.array_index = v.array_index
"""

ALLELE_FREQUENCY_FILTER = GENOTYPE_VALUES + """,
freq AS (
    SELECT v.variant_id, v.chrom, coalesce(s.n_called, 0)::BIGINT AS n_called,
           CASE WHEN s.n_called > 0 THEN s.dosage_sum / (2.0 * s.n_called) END AS af
    FROM variants v LEFT JOIN stats s ON s.chrom = v.chrom AND s.array_index = v.array_index
)
SELECT variant_id, chrom, n_called, af, least(af, 1 - af) AS maf, coalesce(least(af, 1 - af) >= 0.01, false) AS keep
FROM freq
"""

MODEL_SNP_SELECTION = ALLELE_FREQUENCY_FILTER.replace(
    "SELECT variant_id, chrom, n_called, af, least(af, 1 - af) AS maf, coalesce(least(af, 1 - af) >= 0.01, false) AS keep\nFROM freq",
    "SELECT v.variant_id, v.chrom, v.pos FROM variants v JOIN freq f USING (variant_id)\n"
    "WHERE v.genotyped AND coalesce(least(f.af, 1 - f.af) >= 0.01, false)")


MERGED_EVIDENCE = STUDY_VIEWS + """
SELECT u.eid, v.source, v.variable, (h.eid IS NOT NULL)::INT AS positive
FROM universe u CROSS JOIN evidence_variables v
LEFT JOIN source_hits h ON h.eid = u.eid AND h.source = v.source AND h.variable = v.variable
"""

DEFINITION_REPORT = STUDY_VIEWS + """,
definition_criteria AS (
    SELECT * FROM (VALUES
        ('d1', 'methotrexate'), ('d1', 'ciclosporin'), ('d1', 'azathioprine'), ('d1', 'mycophenolate'),
        ('d2', 'methotrexate'), ('d2', 'ciclosporin'), ('d2', 'azathioprine'), ('d2', 'mycophenolate'),
        ('d2', 'topical_steroids'), ('d2', 'topical_calcineurin_inhibitors'),
        ('d3', 'methotrexate'), ('d3', 'ciclosporin'), ('d3', 'azathioprine'), ('d3', 'mycophenolate'),
        ('d3', 'topical_steroids'), ('d3', 'topical_calcineurin_inhibitors'), ('d3', 'topical_coal_tar'),
        ('d3', 'topical_zinc'), ('d3', 'topical_ichthammol'),
        ('d4', 'methotrexate'), ('d4', 'ciclosporin'), ('d4', 'azathioprine'), ('d4', 'mycophenolate'),
        ('d4', 'OTHER'),
        ('d5', 'methotrexate'), ('d5', 'ciclosporin'), ('d5', 'azathioprine'), ('d5', 'mycophenolate'),
        ('d5', 'super_potent_steroids'),
        ('d6', 'methotrexate'), ('d6', 'ciclosporin'), ('d6', 'azathioprine'), ('d6', 'mycophenolate'),
        ('d6', 'super_potent_steroids'), ('d6', 'potent_steroids'),
        ('d7', 'methotrexate'), ('d7', 'ciclosporin'), ('d7', 'azathioprine'), ('d7', 'mycophenolate'),
        ('d7', 'super_potent_steroids_x2'),
        ('d8', 'methotrexate'), ('d8', 'ciclosporin'), ('d8', 'azathioprine'), ('d8', 'mycophenolate'),
        ('d8', 'potent_steroids_x2'),
        ('d9', 'methotrexate'), ('d9', 'ciclosporin'), ('d9', 'azathioprine'), ('d9', 'mycophenolate'),
        ('d9', 'potent_steroids_x2'), ('d9', 'OTHER'),
        ('d10', 'methotrexate'), ('d10', 'ciclosporin'), ('d10', 'azathioprine'), ('d10', 'mycophenolate'),
        ('d10', 'super_potent_steroids_x2'), ('d10', 'OTHER')) t(definition, criterion)
),
sources AS (SELECT * FROM (VALUES ('gp', 'GP prescription'), ('sr', 'Self-report')) t(source, label)),
detail AS (
    SELECT d.definition,
           CASE WHEN d.criterion IN ('methotrexate', 'ciclosporin', 'azathioprine', 'mycophenolate')
                THEN 'Systemics' ELSE 'Topicals' END AS general_phenotype,
           d.criterion AS variable, s.label AS data_type,
           (SELECT count(DISTINCT h.eid) FROM source_hits h
            WHERE h.source = s.source AND h.variable = d.criterion AND h.eid IN (SELECT eid FROM universe)) AS n
    FROM definition_criteria d CROSS JOIN sources s WHERE d.criterion <> 'OTHER'
    UNION ALL
    SELECT d.definition,
           CASE c.field_id WHEN 41272 THEN 'Phototherapy' WHEN 41202 THEN 'Primary diagnosis - ICD10 code'
                ELSE 'Primary diagnosis - ICD9 code' END,
           c.code, NULL,
           (SELECT count(DISTINCT h.eid) FROM hospital h
            WHERE h.field_id = c.field_id AND h.code = c.code AND h.eid IN (SELECT eid FROM universe))
    FROM definition_criteria d CROSS JOIN hospital_codes c WHERE d.criterion = 'OTHER'
),
flag_sums AS (
    SELECT definition, sum(flag) AS n
    FROM (UNPIVOT severity_flags ON d1, d2, d3, d4, d5, d6, d7, d8, d9, d10 INTO NAME definition VALUE flag)
    GROUP BY definition
)
SELECT definition, general_phenotype, variable, data_type, n::BIGINT AS n FROM detail
UNION ALL SELECT definition, NULL, 'unique_cases', NULL, n::BIGINT FROM flag_sums
UNION ALL SELECT definition, NULL, 'non_unique_cases', NULL, sum(n)::BIGINT FROM detail GROUP BY definition
"""

GP_CLASS_DRUG_REPORT = STUDY_VIEWS + """
SELECT r.drug_class, r.drug_name AS drug,
       (SELECT count(DISTINCT g.eid) FROM gp_classified g WHERE g.drug_class = r.drug_class AND g.drug = r.drug)::BIGINT
           AS n,
       false AS is_total
FROM (SELECT DISTINCT drug_class, drug_name, drug FROM gp_classified) r
UNION ALL
SELECT c.drug_class, upper(replace(c.drug_class, '_', ' ')),
       (SELECT count(DISTINCT g.eid) FROM gp_classified g WHERE g.drug_class = c.drug_class)::BIGINT, true
FROM class_names c
UNION ALL
SELECT l.label, CASE l.label WHEN 'super_potent_steroids_x2' THEN 'SUPER POTENT STEROIDS x2'
                             ELSE 'POTENT STEROIDS OR SUPER POTENT STEROIDS' END,
       (SELECT count(*) FROM gp_repeat_hits h WHERE h.label = l.label)::BIGINT, true
FROM repeat_labels l
"""

SR_CLASS_CODE_REPORT = STUDY_VIEWS + """
SELECT p.drug_class, p.drug_key AS code, p.drug,
       (SELECT count(DISTINCT m.eid) FROM universe_med m WHERE m.code = p.drug_key)::BIGINT AS n, false AS is_total
FROM pairs p WHERE p.source = 'sr'
UNION ALL
SELECT c.drug_class, NULL, c.drug_class,
       (SELECT count(DISTINCT s.eid) FROM sr_classified s WHERE s.drug_class = c.drug_class)::BIGINT, true
FROM class_names c
UNION ALL
SELECT l.label, NULL, l.label, (SELECT count(*) FROM sr_repeat_hits h WHERE h.label = l.label)::BIGINT, true
FROM repeat_labels l
"""

COVARIATE_FILE = STUDY_VIEWS + "SELECT * FROM covariates"

COVARIATE_EXPORT_CODED = STUDY_VIEWS + """
SELECT fid, iid,
       CASE WHEN (SELECT coalesce(bool_and(pc1 IN (0, 1)), true) FROM covariates) THEN (CASE pc1 WHEN 1 THEN 2 WHEN 0 THEN 1 END)::DOUBLE ELSE pc1 END AS pc1,
       CASE WHEN (SELECT coalesce(bool_and(pc2 IN (0, 1)), true) FROM covariates) THEN (CASE pc2 WHEN 1 THEN 2 WHEN 0 THEN 1 END)::DOUBLE ELSE pc2 END AS pc2,
       CASE WHEN (SELECT coalesce(bool_and(pc3 IN (0, 1)), true) FROM covariates) THEN (CASE pc3 WHEN 1 THEN 2 WHEN 0 THEN 1 END)::DOUBLE ELSE pc3 END AS pc3,
       CASE WHEN (SELECT coalesce(bool_and(pc4 IN (0, 1)), true) FROM covariates) THEN (CASE pc4 WHEN 1 THEN 2 WHEN 0 THEN 1 END)::DOUBLE ELSE pc4 END AS pc4,
       CASE WHEN (SELECT coalesce(bool_and(pc5 IN (0, 1)), true) FROM covariates) THEN (CASE pc5 WHEN 1 THEN 2 WHEN 0 THEN 1 END)::DOUBLE ELSE pc5 END AS pc5,
       CASE WHEN (SELECT coalesce(bool_and(pc6 IN (0, 1)), true) FROM covariates) THEN (CASE pc6 WHEN 1 THEN 2 WHEN 0 THEN 1 END)::DOUBLE ELSE pc6 END AS pc6,
       CASE WHEN (SELECT coalesce(bool_and(pc7 IN (0, 1)), true) FROM covariates) THEN (CASE pc7 WHEN 1 THEN 2 WHEN 0 THEN 1 END)::DOUBLE ELSE pc7 END AS pc7,
       CASE WHEN (SELECT coalesce(bool_and(pc8 IN (0, 1)), true) FROM covariates) THEN (CASE pc8 WHEN 1 THEN 2 WHEN 0 THEN 1 END)::DOUBLE ELSE pc8 END AS pc8,
       CASE WHEN (SELECT coalesce(bool_and(pc9 IN (0, 1)), true) FROM covariates) THEN (CASE pc9 WHEN 1 THEN 2 WHEN 0 THEN 1 END)::DOUBLE ELSE pc9 END AS pc9,
       CASE WHEN (SELECT coalesce(bool_and(pc10 IN (0, 1)), true) FROM covariates) THEN (CASE pc10 WHEN 1 THEN 2 WHEN 0 THEN 1 END)::DOUBLE ELSE pc10 END AS pc10,
       CASE WHEN (SELECT coalesce(bool_and(sex IN (0, 1)), true) FROM covariates) THEN (CASE sex WHEN 1 THEN 2 WHEN 0 THEN 1 END)::INT ELSE sex END AS sex,
       CASE WHEN (SELECT coalesce(bool_and(age IN (0, 1)), true) FROM covariates) THEN (CASE age WHEN 1 THEN 2 WHEN 0 THEN 1 END)::INT ELSE age END AS age
FROM covariates
"""

WITHDRAWN_IN_OUTPUTS = STUDY_VIEWS + """,
withdrawn_samples AS (SELECT sample_id FROM linker WHERE eid IN (SELECT eid FROM withdrawals))
SELECT 'phenotype' AS output,
       (SELECT count(*) FROM analysis_rows WHERE sample_id IN (SELECT sample_id FROM withdrawn_samples))::BIGINT
           AS leaked
UNION ALL
SELECT 'covariates', (SELECT count(*) FROM covariates WHERE iid IN (SELECT sample_id FROM withdrawn_samples))::BIGINT
"""

SAMPLE_ALIGNMENT = STUDY_VIEWS + "SELECT sample_id, severe, sex, age FROM analysed"

DESIGN_MATRIX = STUDY_VIEWS + """
SELECT sample_id, 1.0::DOUBLE AS intercept, CASE WHEN sex = 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS sex_1,
       age::DOUBLE AS age, pc1, pc2, pc3, pc4, pc5, pc6, pc7, pc8, pc9, pc10
FROM analysed
"""

# Dose masking of drug_name: spaces become '_', then the dose patterns are
# replaced in order.
MASKED_NAME = r"""regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
       regexp_replace(replace(drug_name, ' ', '_'),
           '[0-9]+_mg', '(!mg_dose!)', 'g'), '[0-9]+mg', '(!mg_dose!)', 'g'),
           '[0-9]+_%', '(!%_conc!)', 'g'), '[0-9]+%', '(!%_conc!)', 'g'),
           '[0-9]+gms', '(!gms_weight!)', 'g'), '[0-9]+cm', '(!cm_length!)', 'g'),
           '[0-9]+ml', '(!ml_vol!)', 'g')"""

DRUG_STEM = r"""
SELECT masked, split_part(replace(regexp_replace(masked, '\(!.*?!\)_?', '', 'g'), '*', ''), '_', 1) AS stem
FROM (SELECT DISTINCT """ + MASKED_NAME + """ AS masked
      FROM prescriptions WHERE drug_name IS NOT NULL AND drug_name <> '')
"""

CODE_LIST_EXPANSION = STUDY_VIEWS + """,
tuples AS (SELECT drug, read_2, bnf_code, dmd_code, count(*) AS n FROM named_rx GROUP BY ALL),
vocab AS (
    SELECT drug,
           string_agg(read_2, ';' ORDER BY read_2::BLOB, bnf_code::BLOB, dmd_code::BLOB) AS read_2_concat,
           string_agg(bnf_code, ';' ORDER BY read_2::BLOB, bnf_code::BLOB, dmd_code::BLOB) AS bnf_code_concat,
           string_agg(dmd_code, ';' ORDER BY read_2::BLOB, bnf_code::BLOB, dmd_code::BLOB) AS dmd_code_concat
    FROM tuples GROUP BY drug
),
expanded AS (
    SELECT drug, 'read_2' AS code_type, unnest(string_split(read_2_concat, ';')) AS code FROM vocab
    UNION ALL SELECT drug, 'bnf_code', unnest(string_split(bnf_code_concat, ';')) FROM vocab
    UNION ALL SELECT drug, 'dmd_code', unnest(string_split(dmd_code_concat, ';')) FROM vocab
)
SELECT DISTINCT drug, code_type, code FROM expanded WHERE code <> '-'
"""

MELT_WIDE_FIELDS = """
SELECT eid, field_id, instance, slot, min(code) AS code
FROM coded_slots
WHERE code IS NOT NULL AND field_id IN (41270, 41202, 41203, 41272, 20002, 20003)
  AND eid IN (SELECT eid FROM participants)
GROUP BY eid, field_id, instance, slot
"""

STATEMENTS: dict[str, str] = {
    "gp_diagnosis_match": GP_DIAGNOSIS_MATCH,
    "case_ascertainment": CASE_ASCERTAINMENT,
    "severity_universe": SEVERITY_UNIVERSE,
    "case_code_counts": CASE_CODE_COUNTS,
    "case_summary": CASE_SUMMARY,
    "hospital_evidence": HOSPITAL_EVIDENCE,
    "sr_code_counts": SR_CODE_COUNTS,
    "class_sheet_pairs": CLASS_SHEET_PAIRS,
    "gp_class_exposure": GP_CLASS_EXPOSURE,
    "sr_class_exposure": SR_CLASS_EXPOSURE,
    "gp_repeat_exposure": GP_REPEAT_EXPOSURE,
    "sr_repeat_exposure": SR_REPEAT_EXPOSURE,
    "severity_definitions": SEVERITY_DEFINITIONS,
    "severity_counts": SEVERITY_COUNTS,
    "source_concordance": SOURCE_CONCORDANCE,
    "case_prescription_extract": CASE_PRESCRIPTION_EXTRACT,
    "code_tuple_counts": CODE_TUPLE_COUNTS,
    "prescription_vocabulary": PRESCRIPTION_VOCABULARY,
    "drug_search": DRUG_SEARCH,
    "unnamed_prescriptions": UNNAMED_PRESCRIPTIONS,
    "self_report_vocabulary": SELF_REPORT_VOCABULARY,
    "gp_class_codelist": GP_CLASS_CODELIST,
    "orphan_class_keys": ORPHAN_CLASS_KEYS,
    "cohort_set_operations": COHORT_SET_OPERATIONS,
    "phenotype_file": PHENOTYPE_FILE,
    "mod_severe_phenotype_file": MOD_SEVERE_PHENOTYPE_FILE,
    "phenotype_export_coded": PHENOTYPE_EXPORT_CODED,
    "phenotype_long": PHENOTYPE_LONG,
    "filter_reconciliation": FILTER_RECONCILIATION,
    "exclusion_scenarios": EXCLUSION_SCENARIOS,
    "eligibility_lists": ELIGIBILITY_LISTS,
    "exclusion_reason_counts": EXCLUSION_REASON_COUNTS,
    "dose_masking": DOSE_MASKING,
    "bnf_code_repair": BNF_CODE_REPAIR,
    "code_labels": CODE_LABELS,
    "unexpected_parent_codes": UNEXPECTED_PARENT_CODES,
    "column_missingness": COLUMN_MISSINGNESS,
    "genotype_ingest": GENOTYPE_INGEST,
    "allele_frequency_filter": ALLELE_FREQUENCY_FILTER,
    "model_snp_selection": MODEL_SNP_SELECTION,
    "merged_evidence": MERGED_EVIDENCE,
    "definition_report": DEFINITION_REPORT,
    "gp_class_drug_report": GP_CLASS_DRUG_REPORT,
    "sr_class_code_report": SR_CLASS_CODE_REPORT,
    "covariate_file": COVARIATE_FILE,
    "covariate_export_coded": COVARIATE_EXPORT_CODED,
    "withdrawn_in_outputs": WITHDRAWN_IN_OUTPUTS,
    "sample_alignment": SAMPLE_ALIGNMENT,
    "design_matrix": DESIGN_MATRIX,
    "melt_wide_fields": MELT_WIDE_FIELDS,
    "drug_stem": DRUG_STEM,
    "code_list_expansion": CODE_LIST_EXPANSION,
}
