with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
sel as (select * from cur where project = 'Mobile' and fields['System.WorkItemType'] = 'Product Backlog Item'),
ch as (select collection, id, 'System.WorkItemType' as field, fields['System.WorkItemType'] as old_value,
              'User Story' as new_value from sel
       union all
       select collection, id, 'System.State', fields['System.State'],
              case when fields['System.State'] = 'Done' then 'Closed' else fields['System.State'] end from sel
       union all
       select collection, id, 'System.Tags', fields['System.Tags'],
              array_to_string(list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(fields['System.Tags'], ''), ';'), lambda x: regexp_replace(x, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), lambda x: x <> '') || ['converted'])), '; ') from sel)
select * from ch where old_value is distinct from new_value
