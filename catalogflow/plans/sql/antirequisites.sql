-- Antirequisite codes per (code, restriction text) when the text signals an exclusion or starts with a code.
WITH p AS (
  SELECT DISTINCT regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS code, coalesce(regexp_replace(restrictions, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS restrictions FROM course_records
  WHERE coalesce(regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') <> '' AND coalesce(regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') <> ''
)
SELECT code, restrictions,
       CASE WHEN restrictions <> '' AND (
              contains(lower(restrictions), 'credit may be obtained for only one of')
              OR contains(lower(restrictions), 'credit will not be given for')
              OR contains(lower(restrictions), 'may not be taken for credit')
              OR contains(lower(restrictions), 'not available to students with credit in')
              OR contains(lower(restrictions), 'excluding')
              OR regexp_matches(restrictions, '^[A-Z]{2,5}\*\d{4}'))
            THEN list_filter(regexp_extract_all(restrictions, '[A-Z]{2,5}\*\d{4}'), lambda x: x <> code)
            ELSE []::VARCHAR[] END AS antirequisites
FROM p
