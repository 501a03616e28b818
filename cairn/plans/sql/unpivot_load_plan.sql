with t as (select row_id, nullif(regexp_replace(regexp_replace(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as server_url, nullif(regexp_replace(regexp_replace(regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as project,
                  nullif(regexp_replace(regexp_replace(regexp_replace(recon_type, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as recon_type, lower(nullif(regexp_replace(regexp_replace(regexp_replace(node_point, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '')) as side, nullif(regexp_replace(regexp_replace(regexp_replace(tag, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as tag,
                  [nullif(regexp_replace(regexp_replace(regexp_replace(sheet_1, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(regexp_replace(regexp_replace(sheet_2, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(regexp_replace(regexp_replace(sheet_3, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(regexp_replace(regexp_replace(sheet_4, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '')] as s
           from manifest_rows where sheet = 'load_plan')
select row_id, cast(i as integer) as position, recon_type, side, tag, s[i] as entity, s[i] || '_' || tag as table_name
from (select *, unnest(range(1, 5)) as i from t) where s[i] is not null
