WITH s AS (SELECT application_id, CAST(coalesce(rule_1, 0) + coalesce(rule_2, 0) + coalesce(rule_3, 0) + coalesce(rule_4, 0) + coalesce(rule_5, 0) + coalesce(rule_6, 0) + coalesce(rule_7, 0) + coalesce(rule_8, 0) + coalesce(rule_9, 0) + coalesce(rule_10, 0) + coalesce(rule_11, 0) + coalesce(rule_12, 0) + coalesce(rule_13, 0) + coalesce(rule_14, 0) + coalesce(rule_15, 0) + coalesce(rule_16, 0) + coalesce(rule_17, 0) + coalesce(rule_18, 0) + coalesce(rule_19, 0) + coalesce(rule_20, 0) + coalesce(rule_21, 0) + coalesce(rule_22, 0) + coalesce(rule_23, 0) + coalesce(rule_24, 0) + coalesce(rule_25, 0) + coalesce(rule_26, 0) + coalesce(rule_27, 0) + coalesce(rule_28, 0) + coalesce(rule_29, 0) + coalesce(rule_30, 0) + coalesce(rule_31, 0) + coalesce(rule_32, 0) + coalesce(rule_33, 0) + coalesce(rule_34, 0) + coalesce(rule_35, 0) + coalesce(rule_36, 0) + coalesce(rule_37, 0) + coalesce(rule_38, 0) + coalesce(rule_39, 0) + coalesce(rule_40, 0) + coalesce(rule_41, 0) + coalesce(rule_42, 0) + coalesce(rule_43, 0) + coalesce(rule_44, 0) + coalesce(rule_45, 0) + coalesce(rule_46, 0) + coalesce(rule_47, 0) + coalesce(rule_48, 0) + coalesce(rule_49, 0) + coalesce(rule_50, 0) + coalesce(rule_51, 0) + coalesce(rule_52, 0) + coalesce(rule_53, 0) + coalesce(rule_54, 0) + coalesce(rule_55, 0) + coalesce(rule_56, 0) + coalesce(rule_57, 0) + coalesce(rule_58, 0) + coalesce(rule_59, 0) + coalesce(rule_60, 0) + coalesce(rule_61, 0) + coalesce(rule_62, 0) + coalesce(rule_63, 0) + coalesce(rule_64, 0) + coalesce(rule_65, 0) + coalesce(rule_66, 0) + coalesce(rule_67, 0) + coalesce(rule_68, 0) + coalesce(rule_69, 0) + coalesce(rule_70, 0) + coalesce(rule_71, 0) + coalesce(rule_72, 0) + coalesce(rule_73, 0) + coalesce(rule_74, 0) + coalesce(rule_75, 0) + coalesce(rule_76, 0) + coalesce(rule_77, 0) + coalesce(rule_78, 0) + coalesce(rule_79, 0) + coalesce(rule_80, 0) + coalesce(rule_81, 0) + coalesce(rule_82, 0) + coalesce(rule_83, 0) + coalesce(rule_84, 0) + coalesce(rule_85, 0) + coalesce(rule_86, 0) + coalesce(rule_87, 0) + coalesce(rule_88, 0) + coalesce(rule_89, 0) + coalesce(rule_90, 0) + coalesce(rule_91, 0) + coalesce(rule_92, 0) + coalesce(rule_93, 0) + coalesce(rule_94, 0) + coalesce(rule_95, 0) + coalesce(rule_96, 0) + coalesce(rule_97, 0) + coalesce(rule_98, 0) + coalesce(rule_99, 0) + coalesce(rule_100, 0) + coalesce(rule_101, 0) + coalesce(rule_102, 0) + coalesce(rule_103, 0) + coalesce(rule_104, 0) + coalesce(rule_105, 0) + coalesce(rule_106, 0) + coalesce(rule_107, 0) + coalesce(rule_108, 0) + coalesce(rule_109, 0) + coalesce(rule_110, 0) + coalesce(rule_111, 0) + coalesce(rule_112, 0) + coalesce(rule_113, 0) + coalesce(rule_114, 0) + coalesce(rule_115, 0) + coalesce(rule_116, 0) + coalesce(rule_117, 0) + coalesce(rule_118, 0) + coalesce(rule_119, 0) + coalesce(rule_120, 0) + coalesce(rule_121, 0) + coalesce(rule_122, 0) + coalesce(rule_123, 0) + coalesce(rule_124, 0) + coalesce(rule_125, 0) + coalesce(rule_126, 0) + coalesce(rule_127, 0) + coalesce(rule_128, 0) + coalesce(rule_129, 0) + coalesce(rule_130, 0) + coalesce(rule_131, 0) + coalesce(rule_132, 0) + coalesce(rule_133, 0) + coalesce(rule_134, 0) + coalesce(rule_135, 0) + coalesce(rule_136, 0) + coalesce(rule_137, 0) + coalesce(rule_138, 0) + coalesce(rule_139, 0) + coalesce(rule_140, 0) + coalesce(rule_141, 0) + coalesce(rule_142, 0) + coalesce(rule_143, 0) + coalesce(rule_144, 0) + coalesce(rule_145, 0) + coalesce(rule_146, 0) + coalesce(rule_147, 0) + coalesce(rule_148, 0) + coalesce(rule_149, 0) + coalesce(rule_150, 0) + coalesce(rule_151, 0) + coalesce(rule_152, 0) + coalesce(rule_153, 0) + coalesce(rule_154, 0) + coalesce(rule_155, 0) + coalesce(rule_156, 0) + coalesce(rule_157, 0) + coalesce(rule_158, 0) + coalesce(rule_159, 0) + coalesce(rule_160, 0) + coalesce(rule_161, 0) + coalesce(rule_162, 0) + coalesce(rule_163, 0) + coalesce(rule_164, 0) + coalesce(rule_165, 0) + coalesce(rule_166, 0) + coalesce(rule_167, 0) + coalesce(rule_168, 0) + coalesce(rule_169, 0) + coalesce(rule_170, 0) AS DOUBLE) AS raw_score FROM applications),
m AS (SELECT min(raw_score) AS lo, max(raw_score) AS hi FROM s)
SELECT application_id, raw_score,
  CAST(CASE WHEN hi = lo THEN 999 ELSE round_even(999 + (raw_score - lo) / (hi - lo) * (100 - 999), 0) END AS INTEGER) AS new_score
FROM s, m
