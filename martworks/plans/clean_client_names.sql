-- Raw and cleaned client names.
SELECT client_id, client_name, CASE WHEN list_has_any(list_filter(regexp_split_to_array(client_name, '\s+'), lambda t: t <> ''), ['Dr.', 'Miss', 'Mr.', 'Mrs.', 'Ms.', 'DDS', 'DVM', 'MD', 'PhD'])
         THEN array_to_string(list_filter(regexp_split_to_array(client_name, '\s+'),
                                          lambda t: t <> '' AND NOT list_contains(['Dr.', 'Miss', 'Mr.', 'Mrs.', 'Ms.', 'DDS', 'DVM', 'MD', 'PhD'], t)), ' ')
         ELSE client_name END AS clean_name
FROM client_records
