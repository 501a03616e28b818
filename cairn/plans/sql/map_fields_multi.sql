with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select collection, id, 'Custom.LegacyArea' as target_field, fields['System.AreaPath'] as value from cur
where map_contains(fields, 'System.AreaPath')
union all select collection, id, 'Custom.LegacyIteration', fields['System.IterationPath'] from cur
where map_contains(fields, 'System.IterationPath')
union all select collection, id, 'Custom.LegacyTags', fields['System.Tags'] from cur
where map_contains(fields, 'System.Tags')
