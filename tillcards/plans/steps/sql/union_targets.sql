-- uses: join_target_components, franchise_targets
SELECT *, 'coco' AS feed FROM join_target_components
UNION ALL BY NAME
SELECT *, 'fofo' AS feed FROM franchise_targets
