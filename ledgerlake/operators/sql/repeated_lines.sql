SELECT 'ledger' AS extract, min(seq) AS first_seq, CAST(count(*) AS BIGINT) AS occurrences
FROM ledger_extract
GROUP BY coalesce(HYEAR,''), coalesce(HMONTH,''), coalesce(HDBK,''), coalesce(HDOCNO,''), coalesce(HDOCDATE,''),
         coalesce(HREM,''), coalesce(HID,''), coalesce(HCUSSUP,''), coalesce(HAMOUNT,''), coalesce(HSTATUS,''), coalesce(HMATCHNO,'')
HAVING count(*) > 1
UNION ALL
SELECT 'party', min(seq), count(*)
FROM party_line_extract
GROUP BY coalesce(HYEAR,''), coalesce(HMONTH,''), coalesce(HDBK,''), coalesce(HDOCNO,''), coalesce(HDOCDATE,''),
         coalesce(HREMINT,''), coalesce(HID,''), coalesce(HAMOUNT,''), coalesce(HSTATUS,''), coalesce(HMATCHNO,'')
HAVING count(*) > 1
