select collection, path, regexp_extract(path, '[^/]*$') as file_name,
       array_to_string(string_split(path, '/')[3:len(string_split(path, '/')) - 1], '/') as project_folder,
       case when is_folder then 'Folder' when is_folder is null and size = 0 then 'Folder' else 'File' end as file_type
from tfvc_items where side = 'source'
qualify row_number() over (partition by collection, path order by seq) = 1
