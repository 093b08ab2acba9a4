SELECT * FROM crosswalk
