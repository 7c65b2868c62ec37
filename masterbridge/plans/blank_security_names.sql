-- Mart security names that are empty after stripping edge spaces.
SELECT count(*) FILTER (WHERE regexp_replace(SECURITY_NAME, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') = '') AS violations,
       CASE WHEN count(*) FILTER (WHERE regexp_replace(SECURITY_NAME, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') = '') = 0
            THEN 'pass' ELSE 'fail' END AS status
FROM @build_security_mart
