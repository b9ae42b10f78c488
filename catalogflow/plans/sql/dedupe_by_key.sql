-- Last curated row per (source, dataset, course_code) wins at the key's first position.
SELECT source, dataset, course_code, min(ordinal) AS position,
       arg_max(record_no, ordinal) AS record_no,
       arg_max(raw_requisite, ordinal) AS raw_requisite,
       arg_max(prerequisites, ordinal) AS prerequisites
FROM golden_records
WHERE course_code IS NOT NULL AND course_code <> ''
GROUP BY source, dataset, course_code
