SELECT count(*) AS report_rows, count(*) AS distinct_ids FROM report
