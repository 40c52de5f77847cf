SELECT v.sample_id, coalesce(gene, '.') AS gene,
       list(struct_pack(chrom := v.chrom, pos := v.pos, id := id, ref := ref, alt := alt)
            ORDER BY file_path, line_no, effect_no) AS snvs
FROM vcf_effects JOIN vcf_variants v USING (file_path, line_no)
GROUP BY 1, 2
