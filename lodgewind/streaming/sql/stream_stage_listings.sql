SELECT DISTINCT * FROM staged
