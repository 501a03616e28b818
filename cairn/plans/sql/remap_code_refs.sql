with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select distinct collection, id, r.url as url,
       case when starts_with(r.url, 'vstfs:///VersionControl/Changeset/') and regexp_matches(substr(r.url, 35), '^\d+$')
            then 'vstfs:///VersionControl/Changeset/' || cast(cast(substr(r.url, 35) as bigint) + 5000000 as varchar)
            else r.url end as target_url
from (select collection, id, unnest(relations) as r from cur) where r.rel = 'ArtifactLink'
