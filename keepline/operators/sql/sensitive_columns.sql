-- Adds normalized_name and sensitive to a relation named columns_to_screen, which the including statement defines.
SELECT *, trim(regexp_replace(lower(column_name), '[^a-z0-9]+', '_', 'g'), '_') AS normalized_name,
       list_contains({{sensitive_whole_names}}, normalized_name) OR regexp_matches('_' || normalized_name || '_',
         '_(' || replace(array_to_string({{sensitive_name_parts}}, '|'), '_', '_?') || ')_') AS sensitive
FROM columns_to_screen
