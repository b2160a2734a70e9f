SELECT datasource, substr(tablename, instr(tablename, '.') + 1) AS source_table, loadtype, watermark,
       targetpath || '/' || substr(tablename, instr(tablename, '.') + 1) AS target
FROM load_config WHERE is_active = 1
