SELECT
    search_day AS date,
    entry_point,
    count(*) AS box_uses,
    count(DISTINCT nullif(partner_id, '')) AS partner_ids,
    count(*) FILTER (selection_type IN ('query', 'enter', 'click')) AS box_searches,
    count(*) FILTER (selection_type = 'autocomplete') AS autocompleted,
    count(*) FILTER (selection_type = 'query') AS to_search_page,
    count(selection_element) AS inner_links,
    count(*) FILTER (n_final_result_list_backend_result_count = 0) AS no_results,
    coalesce(sum(n_total_signal_count), 0)::BIGINT AS signals
FROM box_rows
GROUP BY ALL
