with v as (select collection, changeset_id, path, content,
                  (not regexp_matches(hex(content[1:1024]), '^(..)*?(0[0-6]|0B|0E|0F|1[0-9A]|1[C-F]|7F)')) and try(decode(content)) is not null as raw
           from changes where content is not null
           qualify row_number() over (partition by collection, changeset_id, path order by seq) = 1)
select collection, changeset_id, path,
       case when raw then 'rawText' else 'base64encoded' end as content_type,
       cast(case when raw then 65001 else -1 end as integer) as encoding,
       case when raw then decode(content) else to_base64(content) end as payload
from v
