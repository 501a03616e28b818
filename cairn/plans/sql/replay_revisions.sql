with r as (select * from revisions qualify row_number() over (partition by collection, id, rev order by seq) = 1),
sets as (select collection, id, rev as set_rev, unnest(map_keys(fields)) as field, unnest(map_values(fields)) as value from r),
sp as (select *, lead(set_rev) over (partition by collection, id, field order by set_rev) as until_rev from sets)
select r.collection, r.id, r.rev, r.changed, r.changed_by, sp.field, sp.value
from r join sp on r.collection = sp.collection and r.id = sp.id and sp.set_rev <= r.rev
              and (sp.until_rev is null or r.rev < sp.until_rev)
