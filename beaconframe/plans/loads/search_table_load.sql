SELECT
    CASE WHEN udid IS NOT NULL THEN partner_id END AS client_id_partner,
    start_time AS date,
    coalesce(selection_type IN ('query', 'enter', 'click'), FALSE) AS is_search,
    entry_point,
    n_final_result_list_backend_result_count AS num_partner_results_shown,
    final_result_list_contains_history IS NOT NULL AS were_browser_results_shown,
    n_selection_query_length AS final_query_length,
    selection_type AS landing_type,
    selection_class AS landing_rich_type,
    selection_element IS NOT NULL AS landed_on_inner_link,
    n_selection_index AS landing_position,
    selection_type IS NOT DISTINCT FROM 'autocomplete' AS autocompleted,
    selection_type IS NOT DISTINCT FROM 'query' AS navigated_to_search_page,
    n_total_signal_count AS count,
    n_selection_time AS selection_time,
    n_final_result_list_show_time AS final_result_list_show_time,
    selection_source
FROM box_rows
