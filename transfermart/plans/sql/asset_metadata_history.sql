SELECT * FROM asset_versions
