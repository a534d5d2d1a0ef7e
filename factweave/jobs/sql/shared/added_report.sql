SELECT call_seq, item_ord, entity_name,
    CASE WHEN failed_item IS NULL THEN coalesce(added_list, []) END AS added, failed_item
FROM additions
LEFT JOIN failed_additions USING (call_seq)
LEFT JOIN (
    SELECT call_seq, item_ord, list(content ORDER BY list_ord) AS added_list FROM added GROUP BY ALL
) USING (call_seq, item_ord)
