with r as (with src as (select * from tfvc_items where side = 'source'),
b as (select collection, project, path as bp, branch_name from tfvc_items where side = 'source' and is_branch qualify row_number() over (partition by collection, path order by seq) = 1),
it as (select collection, project, path, is_folder, size from src
       where not coalesce(is_branch, false) and path <> '$/' || project
       qualify row_number() over (partition by collection, path order by seq) = 1),
placed as (select it.*, b.bp as branch from it
           join b on it.collection = b.collection and it.project = b.project and starts_with(it.path, b.bp)
           union all
           select it.*, it.project || ' root' from it
           where not exists (select 1 from b where b.collection = it.collection and b.project = it.project
                             and starts_with(it.path, b.bp))),
latest as (select collection, path, max(changeset_id) as changeset_id from changes group by all),
cs as (select * from changesets where kind = 'changeset' qualify row_number() over (partition by collection, changeset_id order by seq) = 1)
select p.collection, p.project, p.branch, p.path, regexp_extract(p.path, '[^/]*$') as file_name,
       case when p.is_folder or (p.is_folder is null and p.size = 0) then 'Folder' else 'File' end as file_type,
       p.size, l.changeset_id, coalesce(cs.author, 'N/A') as author, cs.created,
       coalesce(cs.comment, 'No comment') as comment
from placed p left join latest l on l.collection = p.collection and l.path = p.path
left join cs on cs.collection = p.collection and cs.changeset_id = l.changeset_id)
select case when collection is null or collection = '' then 'NULL' else collection end as collection,
       case when branch is null or branch = '' then 'NULL' else branch end as branch,
       case when path is null or path = '' then 'NULL' else path end as path,
       case when size is null then 'N/A' when size = 0 then 'NULL' else cast(size as varchar) end as size,
       case when changeset_id is null or changeset_id = 0 then 'NULL' else cast(changeset_id as varchar) end as changeset_id,
       case when author is null or author = '' then 'NULL' else author end as author,
       case when created is null then 'N/A' else strftime(timezone('UTC', created), '%Y-%m-%dT%H:%M:%SZ') end as created,
       case when comment is null or comment = '' then 'NULL' else comment end as comment
from r
