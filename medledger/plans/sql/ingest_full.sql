SELECT * FROM emr_providers WHERE datasource = 'hos-a'
