-- uses: company_targets, category_targets, franchise_targets
SELECT target_date, store, 'coco' AS feed, daytargetmultiplier, hdtarget,
       offertarget::DOUBLE AS offertarget, otctarget::DOUBLE AS otctarget,
       coalesce(generictarget, 0) AS generictarget
FROM company_targets
LEFT JOIN category_targets USING (target_date, store)
UNION ALL
SELECT target_date, store, 'fofo', daytargetmultiplier, NULL, offertarget, otctarget, 0
FROM franchise_targets
