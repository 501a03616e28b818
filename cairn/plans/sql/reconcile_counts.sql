with lp0 as (select row_id, nullif(regexp_replace(regexp_replace(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as server_url, nullif(regexp_replace(regexp_replace(regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as project,
                  nullif(regexp_replace(regexp_replace(regexp_replace(recon_type, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as recon_type, lower(nullif(regexp_replace(regexp_replace(regexp_replace(node_point, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '')) as side, nullif(regexp_replace(regexp_replace(regexp_replace(tag, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as tag,
                  [nullif(regexp_replace(regexp_replace(regexp_replace(sheet_1, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(regexp_replace(regexp_replace(sheet_2, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(regexp_replace(regexp_replace(sheet_3, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(regexp_replace(regexp_replace(sheet_4, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '')] as s
           from manifest_rows where sheet = 'load_plan'),
lp as (select * from lp0 qualify row_number() over (partition by server_url, project, recon_type, side, tag, s order by row_id) = 1),
ents as (select * from (select row_id, server_url, project, recon_type, side, tag, unnest(s) as entity from lp)
         where entity is not null),
r1 as (select * from repos qualify row_number() over (partition by side, repo_id order by seq) = 1),
per_row as (select e.*, case
   when entity = 'repos' then (select count(distinct r.repo_id) from r1 r where r.side = e.side
        and r.project = e.project and regexp_replace(r.server_url, '/$', '') = regexp_replace(e.server_url, '/$', ''))
   when entity = 'branches' and recon_type = 'git' then (select count(distinct (g.repo_id, g.ref)) from git_refs g
        join r1 r on r.repo_id = g.repo_id and r.side = g.side where g.side = e.side and r.project = e.project
        and regexp_replace(r.server_url, '/$', '') = regexp_replace(e.server_url, '/$', '') and starts_with(g.ref, 'refs/heads/'))
   when entity = 'branches' and recon_type = 'tfvc' then (select count(distinct t.path) from tfvc_items t
        where t.is_branch and t.side = e.side and t.project = e.project
        and t.collection = regexp_extract(regexp_replace(e.server_url, '/+$', ''), '[^/]*$'))
   when entity = 'tags' then (select count(distinct (g.repo_id, g.ref)) from git_refs g
        join r1 r on r.repo_id = g.repo_id and r.side = g.side where g.side = e.side and r.project = e.project
        and regexp_replace(r.server_url, '/$', '') = regexp_replace(e.server_url, '/$', '') and starts_with(g.ref, 'refs/tags/'))
   when entity = 'work_items' then (select count(distinct w.id) from work_items w where w.side = e.side
        and w.project = e.project and regexp_replace(w.server_url, '/$', '') = regexp_replace(e.server_url, '/$', ''))
   when entity = 'files' then (select count(distinct t.path) from tfvc_items t
        where not coalesce(t.is_folder, false) and t.valid_to is null and t.side = e.side and t.project = e.project
        and t.collection = regexp_extract(regexp_replace(e.server_url, '/+$', ''), '[^/]*$'))
   else 0 end as n
 from ents e),
counts as (select recon_type, side, tag, entity, cast(sum(n) as bigint) as row_count from per_row group by all),
s as (select * from counts where side = 'source'),
t as (select * from counts where side = 'target'),
b as (select coalesce(s.recon_type, t.recon_type) as recon_type, coalesce(s.tag, t.tag) as tag,
             s.row_count as sc, t.row_count as tc
      from s full outer join t on s.recon_type = t.recon_type and s.tag = t.tag and s.entity = t.entity),
tags as (select distinct recon_type, tag from lp),
st as (select tags.recon_type, tags.tag, cast(coalesce(sum(sc), 0) as bigint) as source_rows,
              cast(coalesce(sum(tc), 0) as bigint) as target_rows,
              case when count(sc) > 0 and count(tc) > 0 and bool_and(sc is not null and tc is not null and sc = tc)
                   then 'MATCHED' else 'NOT MATCHED' end as status
       from tags left join b on b.recon_type = tags.recon_type and b.tag = tags.tag group by all)
select * from st
