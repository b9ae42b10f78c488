-- One offering pattern per distinct stripped offerings text: seasons, year patterns and the leftover note.
WITH t AS (SELECT DISTINCT regexp_replace(offerings, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS o FROM course_records),
p AS (
  SELECT o, o IS NOT NULL AND o <> '' AND lower(o) <> 'n/a' AS has FROM t
), r AS (
  SELECT o, has,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(o,
           '\bWinter\b', '', 'gi'), '\bSpring\b', '', 'gi'), '\bSummer\b', '', 'gi'), '\bFall\b', '', 'gi'),
           '\bAll Years\b', '', 'gi'), '\bAll\b', '', 'gi'), '\bEven\b', '', 'gi'), '\bOdd\b', '', 'gi'),
           '\bAnnually\b', '', 'gi'), '\bBiennially\b', '', 'gi'), '\bTriennially\b', '', 'gi') AS rest
  FROM p
)
SELECT o AS offerings, has AS has_pattern,
       CASE WHEN has THEN list_filter(['Winter', 'Spring', 'Summer', 'Fall'],
                                      lambda s: regexp_matches(o, '(?i)\b' || s || '\b')) END AS terms,
       CASE WHEN has THEN list_filter([
         CASE WHEN regexp_matches(o, '(?i)\bAll Years\b') OR regexp_matches(o, '(?i)\bAll\b') THEN 'All' END,
         CASE WHEN regexp_matches(o, '(?i)\bEven\b') THEN 'Even' END,
         CASE WHEN regexp_matches(o, '(?i)\bOdd\b') THEN 'Odd' END,
         CASE WHEN regexp_matches(o, '(?i)\bAnnually\b') THEN 'Annually' END,
         CASE WHEN regexp_matches(o, '(?i)\bBiennially\b') THEN 'Biennially' END,
         CASE WHEN regexp_matches(o, '(?i)\bTriennially\b') THEN 'Triennially' END
       ], lambda x: x IS NOT NULL) END AS years,
       CASE WHEN has THEN nullif(regexp_replace(regexp_replace(rest, ',|\band\b|&', '', 'gi'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') END AS note
FROM r
