with cur as (select * from work_items qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
m as (select row_id, nullif(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as s, nullif(regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as p, nullif(regexp_replace(target_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as tu,
             nullif(regexp_replace(target_project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as tp
      from manifest_rows where sheet = 'work_item_pairs'),
pairs as (select row_id, regexp_replace(s, '/$', '') as s, p, regexp_replace(tu, '/$', '') as tu, coalesce(tp, p) as tp
          from m where s is not null and p is not null and tu is not null),
item as (select row_id, collection, id, project, tp, fields, server_url || '/' || project || '/_workitems/edit/' || id as rid, tu
         from cur join pairs on regexp_replace(server_url, '/$', '') = s and project = p where side = 'source'),
todo as (select * from item where not exists (select 1 from work_items t where t.side = 'target' and regexp_replace(t.server_url, '/$', '') = tu
           and t.project = tp and t.fields['Custom.ReflectedWorkItemId'] = rid)),
r as (select collection, id, fields, changed, changed_by, work_item_type, row_number() over (partition by collection, id order by rev) as target_rev
      from (select * from revisions qualify row_number() over (partition by collection, id, rev order by seq) = 1)),
v as (select row_id, collection, id, project, tp, rid, target_rev, changed, changed_by, work_item_type, r.fields from todo join r using (collection, id)),
f as (select row_id, collection, id, project, tp, target_rev, changed, changed_by, work_item_type,
             unnest(map_keys(fields)) as field, unnest(map_values(fields)) as value from v),
out as (select row_id, collection, id, target_rev, field,
               case when field = 'System.TeamProject' then tp
                    when field in ('System.AreaPath', 'System.IterationPath') then
                      case when value = project then tp when starts_with(value, project || '\') then tp || substr(value, length(project) + 1) else value end
                    else left(regexp_replace(value, '[^ -~\n\r\t]+', '', 'g'), 1000000) end as value, changed, changed_by, work_item_type
        from f where field not in ('Custom.ReflectedWorkItemId', 'System.Description2', 'System.AcceptanceCriteria2'))
select * from out
union all select row_id, collection, id, target_rev, field || '2', value, changed, changed_by, work_item_type from out
  where field in ('System.Description', 'System.AcceptanceCriteria')
union all select row_id, collection, id, target_rev, 'Custom.ReflectedWorkItemId', rid, changed, changed_by, work_item_type from v where target_rev = 1
