select collection, changeset_id, path, change_type, cast(octet_length(content) as bigint) as content_bytes,
       md5(content) as content_md5
from changes where not starts_with(change_type, 'delete') and content is not null
qualify row_number() over (partition by collection, changeset_id, path order by seq) = 1
