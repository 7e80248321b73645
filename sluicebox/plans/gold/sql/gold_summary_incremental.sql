-- uses: gold_page_edit_summary, corrected, gold_page_edit_summary(corrected)
SELECT *, true AS changed
FROM (FROM gold_page_edit_summary_of_corrected EXCEPT FROM gold_page_edit_summary)
UNION ALL
SELECT *, false
FROM (FROM gold_page_edit_summary_of_corrected INTERSECT FROM gold_page_edit_summary)
