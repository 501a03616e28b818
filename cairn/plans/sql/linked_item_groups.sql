with recursive cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
v as (select collection, id from cur),
e0 as (select collection, id as src, try_cast(string_split(r.url, '/workItems/')[-1] as bigint) as dst
       from (select collection, id, unnest(relations) as r from cur) where starts_with(r.rel, 'System.LinkTypes.')),
e1 as (select e0.* from e0 join v a on a.collection = e0.collection and a.id = e0.src
       join v b on b.collection = e0.collection and b.id = e0.dst),
e as (select collection, src, dst from e1 union select collection, dst, src from e1),
reach(collection, id, r) as (select collection, id, id from v
                             union select reach.collection, reach.id, e.dst from reach
                             join e on e.collection = reach.collection and e.src = reach.r),
g as (select collection, id, min(r) as group_id from reach group by all)
select collection, id, group_id, count(*) over (partition by collection, group_id) as group_size from g
