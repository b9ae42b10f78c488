-- The 2,500 requisite rows first in file order.
SELECT row_no, source, course_code, requisites FROM requisite_rows ORDER BY row_no LIMIT 2500
