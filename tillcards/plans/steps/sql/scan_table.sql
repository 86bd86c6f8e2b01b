SELECT * FROM store_master
