SELECT * FROM vcf_effects
