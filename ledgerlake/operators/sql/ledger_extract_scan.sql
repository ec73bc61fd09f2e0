SELECT seq, coalesce(HYEAR,'') AS HYEAR, coalesce(HMONTH,'') AS HMONTH, coalesce(HDBK,'') AS HDBK,
       coalesce(HDOCNO,'') AS HDOCNO, coalesce(HDOCDATE,'') AS HDOCDATE, coalesce(HREM,'') AS HREM, coalesce(HID,'') AS HID,
       coalesce(HCUSSUP,'') AS HCUSSUP, coalesce(HAMOUNT,'') AS HAMOUNT, coalesce(HSTATUS,'') AS HSTATUS,
       coalesce(HMATCHNO,'') AS HMATCHNO
FROM ledger_extract
