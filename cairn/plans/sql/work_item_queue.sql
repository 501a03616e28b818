with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
q as (select collection, project, id,
             case when regexp_matches(fields['System.ChangedDate'], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
                  then try_cast(fields['System.ChangedDate'] as timestamptz) end as changed from cur),
r as (select *, row_number() over (partition by collection, project order by changed desc nulls last, id) as position from q)
select collection, project, id, changed, position, cast((position - 1) // 200 as bigint) as batch from r
