SELECT file_name, file_offset, status FROM sale_status
